-- Hours in which a hashtag is used five times as often as in the mean hour of the day before.
WITH first AS (
  SELECT status_id, ts, text FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, ts DESC NULLS LAST, text DESC NULLS LAST) = 1
), tags AS (
  SELECT date_trunc('hour', ts) AS hour_start, piece
  FROM (SELECT ts, unnest(string_split(text, ' ')) AS piece FROM first) WHERE piece LIKE '#%'
), hours AS (
  SELECT hour_start, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tag, count(*) AS cnt
  FROM tags GROUP BY ALL
), means AS (
  SELECT h.hour_start, h.tag, h.cnt, coalesce(sum(b.cnt), 0) / 24.0 AS trailing_mean
  FROM hours h LEFT JOIN hours b
    ON b.tag = h.tag AND b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 24 HOURS
  GROUP BY ALL
)
SELECT hour_start, tag, cnt, trailing_mean FROM means
WHERE cnt >= 5 AND cnt >= 5 * trailing_mean
  AND hour_start >= (SELECT min(received_at) FROM statuses) + INTERVAL 24 HOURS
