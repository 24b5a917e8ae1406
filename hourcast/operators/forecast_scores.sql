-- MAE, RMSE, MAPE, SMAPE and MASE per outside model and station; the MASE scale searches the panel directly.
WITH panel AS ({{station_panel}}),
a AS ({{external_forecast_align}}),
pairs AS (SELECT * FROM a WHERE y IS NOT NULL AND yhat IS NOT NULL),
steps AS (
  SELECT unique_id, ds,
         abs(CAST(y AS DOUBLE) - lag(CAST(y AS DOUBLE)) OVER (PARTITION BY unique_id ORDER BY ds)) AS d,
         date_diff('hour', lag(ds) OVER (PARTITION BY unique_id ORDER BY ds), ds) AS gap
  FROM panel
),
origins AS (SELECT DISTINCT stn, issued_at FROM pairs),
scale AS (
  SELECT o.stn, o.issued_at, avg(s.d) AS sd
  FROM origins o JOIN steps s
    ON s.unique_id = 'ST_' || CAST(o.stn AS VARCHAR)
   AND s.ds > o.issued_at - INTERVAL 167 HOUR AND s.ds <= o.issued_at AND s.gap = 1
  GROUP BY o.stn, o.issued_at
)
SELECT p.model, p.stn, count(*) AS n,
  avg(abs(p.y - p.yhat)) AS mae,
  sqrt(avg((p.y - p.yhat) * (p.y - p.yhat))) AS rmse,
  avg(CASE WHEN p.y <> 0 THEN abs(p.y - p.yhat) / abs(p.y) END) AS mape,
  avg(CASE WHEN abs(p.y) + abs(p.yhat) > 0 THEN 2 * abs(p.y - p.yhat) / (abs(p.y) + abs(p.yhat)) END) AS smape,
  avg(CASE WHEN s.sd > 0 THEN abs(p.y - p.yhat) / s.sd END) AS mase
FROM pairs p LEFT JOIN scale s ON s.stn = p.stn AND s.issued_at = p.issued_at
GROUP BY p.model, p.stn
