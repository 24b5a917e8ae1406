-- One row per experiment and roster model with the latest eligible run's metrics.
WITH latest AS (
  SELECT experiment, params['model'] AS model, run_id, metrics
  FROM runs
  WHERE status = 'FINISHED' AND params['model'] IN (SELECT model FROM model_roster)
  QUALIFY row_number() OVER (PARTITION BY experiment, params['model'] ORDER BY start_time DESC, run_id) = 1
)
SELECT e.experiment, r.position, r.model, l.run_id,
  CASE WHEN isnan(l.metrics['test_mae']) THEN NULL ELSE l.metrics['test_mae'] END AS test_mae,
  CASE WHEN isnan(l.metrics['test_rmse']) THEN NULL ELSE l.metrics['test_rmse'] END AS test_rmse,
  CASE WHEN isnan(l.metrics['val_loss']) THEN NULL ELSE l.metrics['val_loss'] END AS val_loss
FROM (SELECT DISTINCT experiment FROM runs) e CROSS JOIN model_roster r
LEFT JOIN latest l ON l.experiment = e.experiment AND l.model = r.model
