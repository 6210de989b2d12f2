-- Daily summary of the current post store.
WITH c AS (
  SELECT * FROM post_store
  QUALIFY row_number() OVER (PARTITION BY date, "user" ORDER BY batch_id DESC, status_id DESC, day DESC, id DESC NULLS LAST,
    screen_name DESC NULLS LAST, profile_image_url DESC NULLS LAST, text DESC NULLS LAST, latitude DESC NULLS LAST,
    longitude DESC NULLS LAST, language DESC NULLS LAST, device DESC NULLS LAST, score DESC NULLS LAST) = 1
)
SELECT day, count(*) AS posts, count(DISTINCT id) AS authors,
       count(*) FILTER (WHERE text IS NULL OR regexp_replace(text, '[\x00-\x20]', '', 'g') = '') AS blank,
       count(*) FILTER (WHERE score = -999) AS unknown,
       count(*) FILTER (WHERE score NOT BETWEEN 0 AND 4 AND score <> -999) AS invalid,
       avg(score) FILTER (WHERE score BETWEEN 0 AND 4) AS mean_score
FROM c GROUP BY day
