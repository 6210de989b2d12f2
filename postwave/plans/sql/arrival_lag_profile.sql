-- Daily delivery quality of the status stream.
WITH d AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS deliveries
  FROM statuses GROUP BY 1
), f AS (
  SELECT status_id, min(received_at) AS received_at, arg_min(ts, (received_at, -epoch_us(ts))) AS ts, count(*) AS n
  FROM statuses GROUP BY 1
), g AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
         count(*) AS statuses,
         sum(n - 1) AS repeats,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS late,
         count(*) FILTER (WHERE ts > received_at) AS ahead,
         max((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS max_lag_seconds
  FROM f GROUP BY 1
)
SELECT d.day, d.deliveries, coalesce(g.statuses, 0) AS statuses, CAST(coalesce(g.repeats, 0) AS BIGINT) AS repeats,
       coalesce(g.late, 0) AS late, coalesce(g.ahead, 0) AS ahead, g.max_lag_seconds
FROM d LEFT JOIN g USING (day)
