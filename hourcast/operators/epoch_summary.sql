-- One row per run and epoch with the epoch's losses (largest step wins) and the run's final val_loss.
WITH l AS (
  SELECT run_id, epoch, step,
    CASE WHEN isnan(train_loss_epoch) THEN NULL ELSE train_loss_epoch END AS train_loss_epoch,
    CASE WHEN isnan(val_MAE) THEN NULL ELSE val_MAE END AS val_MAE,
    CASE WHEN isnan(val_MAPE) THEN NULL ELSE val_MAPE END AS val_MAPE,
    CASE WHEN isnan(val_MASE) THEN NULL ELSE val_MASE END AS val_MASE,
    CASE WHEN isnan(val_RMSE) THEN NULL ELSE val_RMSE END AS val_RMSE,
    CASE WHEN isnan(val_SMAPE) THEN NULL ELSE val_SMAPE END AS val_SMAPE,
    CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END AS val_loss
  FROM train_metrics
),
e AS (
  SELECT run_id, epoch, max(step) AS last_step,
    arg_max(train_loss_epoch, step) FILTER (WHERE train_loss_epoch IS NOT NULL) AS train_loss_epoch,
    arg_max(val_MAE, step) FILTER (WHERE val_MAE IS NOT NULL) AS val_MAE,
    arg_max(val_MAPE, step) FILTER (WHERE val_MAPE IS NOT NULL) AS val_MAPE,
    arg_max(val_MASE, step) FILTER (WHERE val_MASE IS NOT NULL) AS val_MASE,
    arg_max(val_RMSE, step) FILTER (WHERE val_RMSE IS NOT NULL) AS val_RMSE,
    arg_max(val_SMAPE, step) FILTER (WHERE val_SMAPE IS NOT NULL) AS val_SMAPE,
    arg_max(val_loss, step) FILTER (WHERE val_loss IS NOT NULL) AS val_loss
  FROM l GROUP BY run_id, epoch
),
f AS (SELECT run_id, arg_max(val_loss, epoch) FILTER (WHERE val_loss IS NOT NULL) AS final_val_loss FROM e GROUP BY run_id)
SELECT e.*, f.final_val_loss FROM e JOIN f USING (run_id)
