-- Each station's last known temperature (first delivery per timestamp) for the 24 hours after its last reading.
WITH kept AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY STN, ds ORDER BY ingest_order) = 1
),
s AS (
  SELECT STN, max(ds) AS last_ds,
         arg_max(y, ds) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) AS last_y
  FROM kept GROUP BY STN
)
SELECT STN, CAST(step AS INTEGER) AS step, last_ds + step * INTERVAL 1 HOUR AS ds, coalesce(last_y, 0.0) AS yhat
FROM s, range(1, 25) t(step)
