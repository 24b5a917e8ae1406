-- Finished runs of the busiest experiment whose model is exactly a roster model.
WITH exp AS (SELECT experiment FROM runs GROUP BY experiment ORDER BY count(*) DESC, experiment LIMIT 1)
SELECT run_id, params['model'] AS model, start_time
FROM runs
WHERE experiment = (SELECT experiment FROM exp) AND status = 'FINISHED'
  AND params['model'] IN (SELECT model FROM model_roster)
