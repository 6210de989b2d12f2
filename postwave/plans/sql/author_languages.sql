-- Authors who post in several languages, with their statuses per language as sent.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
), several AS (
  SELECT "user".id AS author_id FROM s
  WHERE lower(split_part(lang, '-', 1)) <> 'und'
  GROUP BY 1 HAVING count(DISTINCT lower(split_part(lang, '-', 1))) > 1
)
SELECT "user".id AS author_id, lang, count(*) AS statuses,
       count(*) FILTER (lang = "user".lang) AS kept
FROM s WHERE "user".id IN (SELECT author_id FROM several) GROUP BY 1, 2
