-- Distinct training-log lines tagged with the run's header shape.
WITH d AS (SELECT DISTINCT run_id, epoch, step, train_loss_epoch, train_loss_step, val_MAE, val_MAPE, val_MASE, val_RMSE, val_SMAPE, val_loss FROM train_metrics),
s AS (
  SELECT run_id, CASE WHEN count(val_MASE) > 0 THEN 'with_mase' WHEN count(val_loss) > 0 THEN 'without_mase' ELSE 'step_only' END AS shape
  FROM d GROUP BY run_id
)
SELECT d.run_id, s.shape, d.epoch, d.step, d.train_loss_epoch, d.train_loss_step, d.val_MAE, d.val_MAPE, d.val_MASE, d.val_RMSE, d.val_SMAPE, d.val_loss
FROM d JOIN s USING (run_id)
