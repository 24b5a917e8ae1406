-- Last-value forecast over the seven folds: n, MAE and RMSE per station.
WITH panel AS ({{station_panel}}),
b AS (SELECT unique_id, max(ds) AS last_ds, min(ds) AS first_ds FROM panel GROUP BY unique_id),
f AS (
  SELECT b.unique_id, b.last_ds - k * 24 * INTERVAL 1 HOUR AS cutoff_ds
  FROM b, range(1, 8) t(k) WHERE b.last_ds - k * 24 * INTERVAL 1 HOUR >= b.first_ds
),
pairs AS (
  SELECT f.unique_id, CAST(o.y AS DOUBLE) AS yhat, CAST(t.y AS DOUBLE) AS y
  FROM f, range(1, 25) u(s)
  JOIN panel o ON o.unique_id = f.unique_id AND o.ds = f.cutoff_ds
  JOIN panel t ON t.unique_id = f.unique_id AND t.ds = f.cutoff_ds + s * INTERVAL 1 HOUR
)
SELECT unique_id, count(*) AS n, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse
FROM pairs GROUP BY unique_id
