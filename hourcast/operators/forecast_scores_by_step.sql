-- Error by lead time pooled over stations.
WITH a AS ({{external_forecast_align}})
SELECT model, step, count(*) AS n, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(yhat - y) AS bias
FROM a WHERE y IS NOT NULL AND yhat IS NOT NULL GROUP BY model, step
