-- Non-blank current posts per (UTC hour of date, dimension, value).
WITH c AS (
  SELECT * FROM (
    SELECT * FROM post_store
    QUALIFY row_number() OVER (PARTITION BY date, "user" ORDER BY batch_id DESC, status_id DESC, day DESC, id DESC NULLS LAST,
    screen_name DESC NULLS LAST, profile_image_url DESC NULLS LAST, text DESC NULLS LAST, latitude DESC NULLS LAST,
    longitude DESC NULLS LAST, language DESC NULLS LAST, device DESC NULLS LAST, score DESC NULLS LAST) = 1
  ) WHERE text IS NOT NULL AND regexp_replace(text, '[\x00-\x20]', '', 'g') <> ''
)
SELECT window_start, dimension, value, count(*) AS cnt FROM (
  SELECT date_trunc('hour', timezone('UTC', date)) AS window_start, 'language' AS dimension, language AS value FROM c
  UNION ALL
  SELECT date_trunc('hour', timezone('UTC', date)), 'device', device FROM c
) GROUP BY 1, 2, 3
