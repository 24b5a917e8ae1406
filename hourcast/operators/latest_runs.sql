-- Newest eligible run per experiment and roster model, ties to the smallest run_id.
SELECT experiment, params['model'] AS model, run_id, start_time
FROM runs
WHERE status = 'FINISHED' AND params['model'] IN (SELECT model FROM model_roster)
QUALIFY row_number() OVER (PARTITION BY experiment, params['model'] ORDER BY start_time DESC, run_id) = 1
