-- The 100 handles mentioned by the most distinct other authors.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
), m AS (
  SELECT "user".id AS author_id, lower("user".screen_name) AS own,
         lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle
  FROM s WHERE text IS NOT NULL
), h AS (
  SELECT handle, count(DISTINCT author_id) AS mentioners, count(*) AS mentions
  FROM m WHERE own IS NULL OR handle <> own GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY mentioners DESC, mentions DESC, handle) AS INTEGER) AS rank,
       handle, mentioners, mentions
FROM h ORDER BY mentioners DESC, mentions DESC, handle LIMIT 100
