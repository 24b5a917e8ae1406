-- Captured forecast requests: first distinct log event per request beside the decoded size and outcome.
WITH d AS ({{request_decode}}),
sizes AS (
  SELECT request_id, CAST(count(*) FILTER (WHERE error IS NULL) AS INTEGER) AS points, max(h) AS h, max(error) AS error
  FROM d GROUP BY request_id
),
ev AS (
  SELECT DISTINCT event_id, request_id, status, duration_s FROM request_log WHERE request_id IS NOT NULL
),
firsts AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_id) = 1)
SELECT s.request_id, f.status, f.duration_s, s.points, s.h, s.error
FROM firsts f JOIN sizes s USING (request_id)
