-- Per run the epoch where validation loss failed to improve three known epochs in a row.
WITH e AS ({{epoch_summary}}),
k AS (
  SELECT run_id, epoch, val_loss,
    row_number() OVER w AS idx,
    min(val_loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM e WHERE val_loss IS NOT NULL
  WINDOW w AS (PARTITION BY run_id ORDER BY epoch)
),
i AS (SELECT *, prev_best IS NULL OR val_loss < prev_best AS improving FROM k),
r AS (
  SELECT *, idx - max(CASE WHEN improving THEN idx END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS since
  FROM i
),
s AS (SELECT *, min(CASE WHEN since = 3 THEN idx END) OVER (PARTITION BY run_id) AS stop_idx FROM r)
SELECT run_id, CAST(count(*) AS INTEGER) AS epochs_validated,
  CAST(max(CASE WHEN improving AND (stop_idx IS NULL OR idx <= stop_idx) THEN epoch END) AS INTEGER) AS last_improving_epoch,
  CAST(max(CASE WHEN idx = stop_idx THEN epoch END) AS INTEGER) AS stop_epoch
FROM s GROUP BY run_id
