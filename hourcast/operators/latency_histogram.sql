-- Cumulative latency buckets, sum and count per method and path over distinct events with a duration.
WITH e AS (SELECT DISTINCT event_id, method, path, duration_s FROM request_log WHERE duration_s IS NOT NULL)
SELECT method, path, count(*) AS count, sum(duration_s) AS sum_s,
  [count(*) FILTER (WHERE duration_s <= 0.005), count(*) FILTER (WHERE duration_s <= 0.01),
   count(*) FILTER (WHERE duration_s <= 0.025), count(*) FILTER (WHERE duration_s <= 0.05),
   count(*) FILTER (WHERE duration_s <= 0.1), count(*) FILTER (WHERE duration_s <= 0.25),
   count(*) FILTER (WHERE duration_s <= 0.5), count(*) FILTER (WHERE duration_s <= 1),
   count(*) FILTER (WHERE duration_s <= 2), count(*) FILTER (WHERE duration_s <= 5),
   count(*) FILTER (WHERE duration_s <= 10), count(*)] AS buckets
FROM e GROUP BY method, path
