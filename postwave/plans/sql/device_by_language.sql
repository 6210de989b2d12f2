-- Share of each posting client among the statuses of each post language.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
)
SELECT lang, source AS device, count(*) AS statuses,
       count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM s GROUP BY lang, source
