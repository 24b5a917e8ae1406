-- Per run the kept epoch: lowest validation loss (earliest on ties), else the latest epoch.
WITH e AS ({{epoch_summary}})
SELECT run_id,
  CAST(coalesce(arg_min(epoch, (val_loss, epoch)) FILTER (WHERE val_loss IS NOT NULL), max(epoch)) AS INTEGER) AS best_epoch,
  min(val_loss) AS best_val_loss,
  CASE WHEN count(val_loss) > 0 THEN 'val_loss' ELSE 'last_epoch' END AS basis
FROM e GROUP BY run_id
