-- Per-station quality profile of the raw feed; late rows by direct search for an
-- earlier-delivered row at least a day ahead.
WITH late AS (
  SELECT o.STN, count(*) AS late_rows
  FROM observations o
  WHERE EXISTS (SELECT 1 FROM observations o2
                WHERE o2.STN = o.STN AND o2.ds >= o.ds + INTERVAL 24 HOUR
                  AND o2.ingest_order < o.ingest_order)
  GROUP BY o.STN
),
revised AS (
  SELECT STN, count(*) AS revised_times
  FROM (SELECT STN, ds FROM observations GROUP BY STN, ds HAVING count(DISTINCT ingest_order) > 1)
  GROUP BY STN
),
base AS (
  SELECT STN,
    count(*) AS rows,
    count(*) - count(DISTINCT ingest_order) AS exact_copies,
    count(*) FILTER (WHERE epoch_us(ds) % 3600000000 <> 0) AS off_grid,
    count(*) FILTER (WHERE y IS NULL) AS null_y,
    count(*) FILTER (WHERE isnan(y)) AS nan_y,
    sum((FH IS NULL OR isnan(FH))::INT + (FF IS NULL OR isnan(FF))::INT + (FX IS NULL OR isnan(FX))::INT
        + (U IS NULL OR isnan(U))::INT + (P IS NULL OR isnan(P))::INT + (Q IS NULL OR isnan(Q))::INT
        + (RH IS NULL OR isnan(RH))::INT) AS missing_covariates,
    min(ds) AS first_ds, max(ds) AS last_ds
  FROM observations GROUP BY STN
)
SELECT b.STN, b.rows, b.exact_copies, b.off_grid, coalesce(r.revised_times, 0) AS revised_times,
       b.null_y, b.nan_y, b.missing_covariates, coalesce(l.late_rows, 0) AS late_rows, b.first_ds, b.last_ds
FROM base b LEFT JOIN revised r USING (STN) LEFT JOIN late l USING (STN)
