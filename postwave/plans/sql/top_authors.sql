-- The 20 most active authors with their latest handle and located statuses.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
), a AS (
  SELECT "user".id AS user_id,
         arg_max("user".screen_name, (ts, status_id)) AS screen_name,
         count(*) AS statuses,
         count(*) FILTER (WHERE geo_location IS NOT NULL) AS located
  FROM s GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY statuses DESC, user_id) AS INTEGER) AS rank,
       user_id, screen_name, statuses, located
FROM a ORDER BY statuses DESC, user_id LIMIT 20
