-- Outside-model bias and MAE by target hour of day over aligned pairs with both values known.
WITH a AS ({{external_forecast_align}})
SELECT model, CAST(hour(target_ds) AS INTEGER) AS hour, count(*) AS n, avg(yhat - y) AS bias, avg(abs(yhat - y)) AS mae
FROM a WHERE y IS NOT NULL AND yhat IS NOT NULL GROUP BY model, hour(target_ds)
