-- Every aligned row of the latest origin per model and station.
WITH a AS ({{external_forecast_align}})
SELECT model, stn, issued_at, step, target_ds, y, yhat FROM a
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY model, stn)
