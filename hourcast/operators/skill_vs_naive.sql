-- Model MAE beside repeating the panel value at the origin, over the same targets.
WITH panel AS ({{station_panel}}),
a AS ({{external_forecast_align}}),
j AS (
  SELECT a.model, a.stn, a.y, a.yhat, CAST(p.y AS DOUBLE) AS naive
  FROM a JOIN panel p ON p.unique_id = 'ST_' || CAST(a.stn AS VARCHAR) AND p.ds = a.issued_at
  WHERE a.y IS NOT NULL AND a.yhat IS NOT NULL
)
SELECT model, stn, count(*) AS n, avg(abs(y - yhat)) AS mae_model, avg(abs(y - naive)) AS mae_naive,
       CASE WHEN avg(abs(y - naive)) <> 0 THEN 1 - avg(abs(y - yhat)) / avg(abs(y - naive)) END AS skill
FROM j GROUP BY model, stn
