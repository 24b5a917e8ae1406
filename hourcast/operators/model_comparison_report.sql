-- The model comparison of the busiest experiment without the position column.
SELECT model, run_id, test_mae, test_rmse, val_loss FROM ({{model_comparison}})
