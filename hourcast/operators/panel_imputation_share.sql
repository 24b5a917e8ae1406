-- Per station and month of the hourly grid: hours, hours without a known kept temperature, and weather gaps.
WITH cleaned AS (
  SELECT STN, ds, ingest_order,
         CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
         CASE WHEN isnan(FH) THEN NULL ELSE FH END AS FH, CASE WHEN isnan(FF) THEN NULL ELSE FF END AS FF,
         CASE WHEN isnan(FX) THEN NULL ELSE FX END AS FX, CASE WHEN isnan(U) THEN NULL ELSE U END AS U,
         CASE WHEN isnan(P) THEN NULL ELSE P END AS P, CASE WHEN isnan(Q) THEN NULL ELSE Q END AS Q,
         CASE WHEN isnan(RH) THEN NULL ELSE RH END AS RH
  FROM observations WHERE epoch_us(ds) % 3600000000 = 0
),
kept AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY STN, ds ORDER BY ingest_order) = 1),
spans AS (SELECT STN, min(ds) AS lo, max(ds) AS hi FROM kept GROUP BY STN HAVING count(y) > 0),
grid AS (SELECT STN, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ds FROM spans),
j AS (SELECT g.STN, g.ds, k.y, k.FH, k.FF, k.FX, k.U, k.P, k.Q, k.RH FROM grid g LEFT JOIN kept k ON k.STN = g.STN AND k.ds = g.ds)
SELECT 'ST_' || CAST(STN AS VARCHAR) AS unique_id, CAST(date_trunc('month', ds) AS DATE) AS month,
  count(*) AS hours, count(*) FILTER (WHERE y IS NULL) AS imputed_y_hours,
  count(*) FILTER (WHERE y IS NULL) / count(*) AS imputed_y_share,
  sum((FH IS NULL)::BIGINT + (FF IS NULL)::BIGINT + (FX IS NULL)::BIGINT + (U IS NULL)::BIGINT
      + (P IS NULL)::BIGINT + (Q IS NULL)::BIGINT + (RH IS NULL)::BIGINT) AS covariate_gaps
FROM j GROUP BY STN, date_trunc('month', ds)
