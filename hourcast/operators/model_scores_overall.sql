-- Pooled error per outside model over all stations and targets.
WITH a AS ({{external_forecast_align}})
SELECT model,
  count(*) FILTER (WHERE y IS NOT NULL AND yhat IS NOT NULL) AS n,
  count(DISTINCT stn) FILTER (WHERE y IS NOT NULL AND yhat IS NOT NULL) AS stations,
  count(*) FILTER (WHERE y IS NULL OR yhat IS NULL) AS unscored,
  avg(abs(y - yhat)) AS mae,
  sqrt(avg((y - yhat) * (y - yhat))) AS rmse
FROM a GROUP BY model
