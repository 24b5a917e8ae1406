-- Finished runs of roster models, numbered per experiment and horizon, with the version to deploy.
WITH versions AS (
  SELECT p.run_id, p.experiment, p.horizon_hours, p.model, p.test_mae,
    row_number() OVER line AS version,
    min(p.test_mae) OVER (line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM ({{run_params}}) p
  WHERE p.status = 'FINISHED' AND p.model IN (SELECT model FROM model_roster)
  WINDOW line AS (PARTITION BY p.experiment, p.horizon_hours ORDER BY p.start_time, p.run_id)
),
judged AS (SELECT *, coalesce(test_mae < coalesce(best_before, 'infinity'::DOUBLE), false) AS promoted FROM versions)
SELECT run_id, experiment, horizon_hours, version, model, test_mae, promoted,
  coalesce(version = max(version) FILTER (WHERE promoted) OVER (PARTITION BY experiment, horizon_hours), false) AS deployed
FROM judged
