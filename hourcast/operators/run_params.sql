-- Run records flattened into typed parameter and metric columns.
SELECT run_id, experiment, status, start_time, end_time,
  CASE WHEN regexp_full_match(trim(params['station_id']), '[+-]?[0-9]+') THEN TRY_CAST(trim(params['station_id']) AS BIGINT) END AS station_id,
  CASE WHEN regexp_full_match(trim(params['horizon_hours']), '[+-]?[0-9]+') THEN TRY_CAST(trim(params['horizon_hours']) AS INTEGER) END AS horizon_hours,
  CASE WHEN regexp_full_match(trim(params['encoder_hours']), '[+-]?[0-9]+') THEN TRY_CAST(trim(params['encoder_hours']) AS INTEGER) END AS encoder_hours,
  CASE WHEN regexp_full_match(trim(params['n_windows']), '[+-]?[0-9]+') THEN TRY_CAST(trim(params['n_windows']) AS INTEGER) END AS n_windows,
  CASE WHEN regexp_full_match(trim(params['epochs']), '[+-]?[0-9]+') THEN TRY_CAST(trim(params['epochs']) AS INTEGER) END AS epochs,
  CASE WHEN regexp_full_match(trim(params['batch_size']), '[+-]?[0-9]+') THEN TRY_CAST(trim(params['batch_size']) AS INTEGER) END AS batch_size,
  CASE WHEN regexp_full_match(trim(params['num_workers']), '[+-]?[0-9]+') THEN TRY_CAST(trim(params['num_workers']) AS INTEGER) END AS num_workers,
  params['model'] AS model,
  CASE WHEN isnan(metrics['test_mae']) THEN NULL ELSE metrics['test_mae'] END AS test_mae,
  CASE WHEN isnan(metrics['test_rmse']) THEN NULL ELSE metrics['test_rmse'] END AS test_rmse,
  CASE WHEN isnan(metrics['val_loss']) THEN NULL ELSE metrics['val_loss'] END AS val_loss
FROM runs
