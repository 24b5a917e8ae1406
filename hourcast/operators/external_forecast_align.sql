-- Surviving outside forecasts (largest forecast_id per model, station, origin and step) with the panel's y.
WITH panel AS ({{station_panel}}),
f AS (
  SELECT * FROM external_forecasts
  QUALIFY row_number() OVER (PARTITION BY model, stn, issued_at, step ORDER BY forecast_id DESC) = 1
)
SELECT f.model, f.stn, f.issued_at, f.step, f.target_ds,
       CASE WHEN isnan(f.yhat) THEN NULL ELSE f.yhat END AS yhat, CAST(p.y AS DOUBLE) AS y
FROM f LEFT JOIN panel p ON p.unique_id = 'ST_' || CAST(f.stn AS VARCHAR) AND p.ds = f.target_ds
