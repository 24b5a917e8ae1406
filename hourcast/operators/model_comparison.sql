-- Roster models in order with the latest eligible run of the busiest experiment and its metrics.
WITH exp AS (SELECT experiment FROM runs GROUP BY experiment ORDER BY count(*) DESC, experiment LIMIT 1),
latest AS (
  SELECT params['model'] AS model, run_id, metrics
  FROM runs
  WHERE experiment = (SELECT experiment FROM exp) AND status = 'FINISHED'
    AND params['model'] IN (SELECT model FROM model_roster)
  QUALIFY row_number() OVER (PARTITION BY params['model'] ORDER BY start_time DESC, run_id) = 1
)
SELECT r.position, r.model, l.run_id,
  CASE WHEN isnan(l.metrics['test_mae']) THEN NULL ELSE l.metrics['test_mae'] END AS test_mae,
  CASE WHEN isnan(l.metrics['test_rmse']) THEN NULL ELSE l.metrics['test_rmse'] END AS test_rmse,
  CASE WHEN isnan(l.metrics['val_loss']) THEN NULL ELSE l.metrics['val_loss'] END AS val_loss
FROM model_roster r LEFT JOIN latest l ON l.model = r.model
ORDER BY r.position
