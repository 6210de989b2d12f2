-- Per (UTC day of ts, hashtag): occurrences, statuses and distinct authors.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
), p AS (
  SELECT status_id, ts, "user".id AS user_id, unnest(string_split(text, ' ')) AS piece
  FROM s WHERE text IS NOT NULL
), t AS (
  SELECT status_id, CAST(timezone('UTC', ts) AS DATE) AS day, user_id,
         regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tag
  FROM p WHERE starts_with(piece, '#')
)
SELECT day, tag, count(*) AS occurrences, count(DISTINCT status_id) AS statuses,
       count(DISTINCT user_id) AS authors
FROM t GROUP BY day, tag
