-- Requests per second in every 5-minute window starting on a 15-second boundary, per label set.
WITH e AS (SELECT DISTINCT event_id, ts, method, path, status FROM request_log),
w AS (
  SELECT make_timestamptz(CAST((floor(epoch_us(ts) / 15000000) - k) * 15000000 AS BIGINT)) AS window_start, method, path, status
  FROM e, range(0, 20) t(k)
)
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, method, path, status,
       count(*) AS count, count(*) / 300.0 AS rate
FROM w GROUP BY window_start, method, path, status
