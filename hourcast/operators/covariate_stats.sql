-- Mean and population sd (0 -> 1) of each covariate over pooled training rows.
WITH panel AS ({{station_panel}}),
idx AS (SELECT *, date_diff('hour', min(ds) OVER (), ds) AS time_idx FROM panel),
g AS (SELECT max(time_idx) AS m FROM idx),
cut AS (SELECT greatest(m - 336, 192) AS val_cut FROM g),
tr AS (SELECT idx.* FROM idx, cut WHERE time_idx <= val_cut),
long AS (
  UNPIVOT (SELECT FH, FF, FX, U, P, Q, RH, hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos, hour, dow, month FROM tr)
  ON FH, FF, FX, U, P, Q, RH, hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos, hour, dow, month
  INTO NAME "column" VALUE v
)
SELECT "column", count(*) AS n, avg(CAST(v AS DOUBLE)) AS mean,
       CASE WHEN stddev_pop(CAST(v AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST(v AS DOUBLE)) END AS scale
FROM long GROUP BY "column"
