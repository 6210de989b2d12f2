-- The 25 raw device strings with most non-blank current posts.
WITH c AS (
  SELECT * FROM post_store
  QUALIFY row_number() OVER (PARTITION BY date, "user" ORDER BY batch_id DESC, status_id DESC, day DESC, id DESC NULLS LAST,
    screen_name DESC NULLS LAST, profile_image_url DESC NULLS LAST, text DESC NULLS LAST, latitude DESC NULLS LAST,
    longitude DESC NULLS LAST, language DESC NULLS LAST, device DESC NULLS LAST, score DESC NULLS LAST) = 1
), g AS (
  SELECT device, count(*) AS cnt FROM c
  WHERE text IS NOT NULL AND regexp_replace(text, '[\x00-\x20]', '', 'g') <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, device NULLS LAST) AS INTEGER) AS rank, device, cnt
FROM g ORDER BY cnt DESC, device NULLS LAST LIMIT 25
