-- 95th-percentile latency per sliding 5-minute window across all routes, interpolated in the histogram buckets.
WITH e AS (SELECT DISTINCT event_id, ts, duration_s FROM request_log WHERE duration_s IS NOT NULL),
w AS (
  SELECT make_timestamptz(CAST((floor(epoch_us(ts) / 15000000) - k) * 15000000 AS BIGINT)) AS window_start, duration_s
  FROM e, range(0, 20) t(k)
),
h AS (
  SELECT window_start, count(*) AS total,
    [count(*) FILTER (WHERE duration_s <= 0.005), count(*) FILTER (WHERE duration_s <= 0.01),
     count(*) FILTER (WHERE duration_s <= 0.025), count(*) FILTER (WHERE duration_s <= 0.05),
     count(*) FILTER (WHERE duration_s <= 0.1), count(*) FILTER (WHERE duration_s <= 0.25),
     count(*) FILTER (WHERE duration_s <= 0.5), count(*) FILTER (WHERE duration_s <= 1),
     count(*) FILTER (WHERE duration_s <= 2), count(*) FILTER (WHERE duration_s <= 5),
     count(*) FILTER (WHERE duration_s <= 10), count(*)] AS c
  FROM w GROUP BY window_start
),
b AS (
  SELECT *, [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0] AS bounds, 0.95 * total AS rank FROM h
),
i AS (SELECT *, list_position(list_transform(c, lambda x: x >= rank), true) AS idx FROM b)
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, total,
  CASE WHEN idx = 12 THEN 10.0
       ELSE (CASE WHEN idx = 1 THEN 0.0 ELSE bounds[idx - 1] END)
            + (bounds[idx] - CASE WHEN idx = 1 THEN 0.0 ELSE bounds[idx - 1] END)
              * (rank - CASE WHEN idx = 1 THEN 0 ELSE c[idx - 1] END)
              / (c[idx] - CASE WHEN idx = 1 THEN 0 ELSE c[idx - 1] END) END AS p95
FROM i
