-- Top 10 hashtags of English statuses per trailing hour, every ten minutes of ts.
WITH s AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST,
    lang DESC NULLS LAST, source DESC NULLS LAST, "user".id DESC NULLS LAST, "user".name DESC NULLS LAST,
    "user".screen_name DESC NULLS LAST, "user".mini_profile_image_url DESC NULLS LAST, "user".lang DESC NULLS LAST,
    "user".time_zone DESC NULLS LAST, geo_location DESC NULLS LAST) = 1
), p AS (
  SELECT ts, unnest(string_split(text, ' ')) AS piece
  FROM s WHERE text IS NOT NULL AND lang = 'en' AND "user".lang = 'en'
), t AS (
  SELECT floor(epoch_us(ts) / 600000000)::BIGINT AS pane,
         regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tag
  FROM p WHERE starts_with(piece, '#')
), w AS (
  SELECT pane + k AS e, tag, count(*) AS cnt
  FROM t, range(1, 7) r(k) GROUP BY 1, 2
), r AS (
  SELECT e, tag, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, tag) AS rank FROM w
)
SELECT make_timestamp(e * 600000000) AS window_end, CAST(rank AS INTEGER) AS rank, tag, cnt
FROM r WHERE rank <= 10
