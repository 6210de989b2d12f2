-- Texts that several accounts post alike, links, mentions, case and white space apart.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
), bare AS (
  SELECT status_id, ts, "user".id AS author, trim(regexp_replace(regexp_replace(regexp_replace(
           lower(text), 'https?://[^\x00-\x20\x{A0}]*', '', 'g'), '@[a-z0-9_]+', '', 'g'), '[\x00-\x20\x{A0}]+', ' ', 'g')) AS text
  FROM s WHERE text NOT LIKE 'RT @%'
)
SELECT text, count(*) AS statuses, count(DISTINCT author) AS authors, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(status_id, (ts, status_id)) AS first_status_id
FROM bare WHERE text <> '' GROUP BY text HAVING count(DISTINCT author) > 1
