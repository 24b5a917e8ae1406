-- Reported validation loss beside the best and last logged epochs of every logged run.
WITH e AS ({{epoch_summary}}),
b AS ({{best_epoch}}),
s AS ({{early_stop_epoch}}),
l AS (SELECT run_id, CAST(max(epoch) AS INTEGER) AS last_epoch, max(final_val_loss) AS last_val_loss FROM e GROUP BY run_id)
SELECT r.run_id, r.params['model'] AS model, r.status,
  CASE WHEN isnan(r.metrics['val_loss']) THEN NULL ELSE r.metrics['val_loss'] END AS reported_val_loss,
  b.best_epoch, b.best_val_loss, l.last_epoch, l.last_val_loss, s.stop_epoch,
  CASE WHEN r.metrics['val_loss'] IS NOT NULL AND NOT isnan(r.metrics['val_loss']) AND b.best_val_loss IS NOT NULL
       THEN abs(r.metrics['val_loss'] - b.best_val_loss) > 1e-9 * greatest(abs(r.metrics['val_loss']), abs(b.best_val_loss)) END AS mismatch
FROM runs r JOIN l USING (run_id) JOIN b USING (run_id) LEFT JOIN s USING (run_id)
