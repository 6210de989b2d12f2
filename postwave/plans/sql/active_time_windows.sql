-- The 15 busiest (author time zone, UTC day of ts) pairs.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
), c AS (
  SELECT "user".time_zone AS time_zone, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS total_count
  FROM s WHERE "user".time_zone IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY total_count DESC, time_zone, day) AS INTEGER) AS rank,
       time_zone, day, total_count
FROM c ORDER BY total_count DESC, time_zone, day LIMIT 15
