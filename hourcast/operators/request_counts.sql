-- Distinct requests per method, path and status.
SELECT method, path, status, count(DISTINCT event_id) AS count FROM request_log GROUP BY method, path, status
