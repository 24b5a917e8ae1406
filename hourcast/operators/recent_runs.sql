-- The 200 newest finished runs of the busiest experiment, newest first.
WITH exp AS (SELECT experiment FROM runs GROUP BY experiment ORDER BY count(*) DESC, experiment LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, run_id) AS INTEGER) AS rank, run_id, start_time, params['model'] AS model
FROM runs
WHERE experiment = (SELECT experiment FROM exp) AND status = 'FINISHED'
ORDER BY start_time DESC, run_id
LIMIT 200
