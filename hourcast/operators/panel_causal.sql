-- Forward-fill-only panel with imputation flags; hours before the first known temperature dropped.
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
spans AS (SELECT STN, min(ds) AS lo, max(ds) AS hi FROM kept GROUP BY STN),
grid AS (SELECT STN, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ds FROM spans),
joined AS (
  SELECT g.STN, g.ds, k.y, k.FH, k.FF, k.FX, k.U, k.P, k.Q, k.RH
  FROM grid g LEFT JOIN kept k ON k.STN = g.STN AND k.ds = g.ds
),
filled AS (
  SELECT STN, ds,
    coalesce(y, last_value(y IGNORE NULLS) OVER past) AS yf,
    coalesce(FH, last_value(FH IGNORE NULLS) OVER past, 0) AS FH,
    coalesce(FF, last_value(FF IGNORE NULLS) OVER past, 0) AS FF,
    coalesce(FX, last_value(FX IGNORE NULLS) OVER past, 0) AS FX,
    coalesce(U, last_value(U IGNORE NULLS) OVER past, 0) AS U,
    coalesce(P, last_value(P IGNORE NULLS) OVER past, 0) AS P,
    coalesce(Q, last_value(Q IGNORE NULLS) OVER past, 0) AS Q,
    coalesce(RH, last_value(RH IGNORE NULLS) OVER past, 0) AS RH,
    y IS NULL AS y_imputed,
    CAST((FH IS NULL)::INT + (FF IS NULL)::INT + (FX IS NULL)::INT + (U IS NULL)::INT + (P IS NULL)::INT
         + (Q IS NULL)::INT + (RH IS NULL)::INT AS INTEGER) AS covariates_imputed
  FROM joined
  WINDOW past AS (PARTITION BY STN ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT 'ST_' || CAST(STN AS VARCHAR) AS unique_id, ds, CAST(yf AS FLOAT) AS y,
  CAST(FH AS FLOAT) AS FH, CAST(FF AS FLOAT) AS FF, CAST(FX AS FLOAT) AS FX, CAST(U AS FLOAT) AS U,
  CAST(P AS FLOAT) AS P, CAST(Q AS FLOAT) AS Q, CAST(RH AS FLOAT) AS RH,
  CAST(sin(2 * pi() * hour(ds) / 24) AS FLOAT) AS hour_sin, CAST(cos(2 * pi() * hour(ds) / 24) AS FLOAT) AS hour_cos,
  CAST(sin(2 * pi() * (isodow(ds) - 1) / 7) AS FLOAT) AS dow_sin, CAST(cos(2 * pi() * (isodow(ds) - 1) / 7) AS FLOAT) AS dow_cos,
  CAST(sin(2 * pi() * month(ds) / 12) AS FLOAT) AS month_sin, CAST(cos(2 * pi() * month(ds) / 12) AS FLOAT) AS month_cos,
  CAST(hour(ds) AS FLOAT) AS hour, CAST(isodow(ds) - 1 AS FLOAT) AS dow, CAST(month(ds) AS FLOAT) AS month,
  y_imputed, covariates_imputed
FROM filled WHERE yf IS NOT NULL
