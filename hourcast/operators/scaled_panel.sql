-- The panel standardised with training statistics: y per station, covariates per column.
WITH panel AS ({{station_panel}}),
ts AS ({{target_stats}}),
cs AS ({{covariate_stats}}),
w AS (SELECT
  max(mean) FILTER (WHERE "column" = 'FH') AS FH_m, max(scale) FILTER (WHERE "column" = 'FH') AS FH_s,
  max(mean) FILTER (WHERE "column" = 'FF') AS FF_m, max(scale) FILTER (WHERE "column" = 'FF') AS FF_s,
  max(mean) FILTER (WHERE "column" = 'FX') AS FX_m, max(scale) FILTER (WHERE "column" = 'FX') AS FX_s,
  max(mean) FILTER (WHERE "column" = 'U') AS U_m, max(scale) FILTER (WHERE "column" = 'U') AS U_s,
  max(mean) FILTER (WHERE "column" = 'P') AS P_m, max(scale) FILTER (WHERE "column" = 'P') AS P_s,
  max(mean) FILTER (WHERE "column" = 'Q') AS Q_m, max(scale) FILTER (WHERE "column" = 'Q') AS Q_s,
  max(mean) FILTER (WHERE "column" = 'RH') AS RH_m, max(scale) FILTER (WHERE "column" = 'RH') AS RH_s,
  max(mean) FILTER (WHERE "column" = 'hour_sin') AS hour_sin_m, max(scale) FILTER (WHERE "column" = 'hour_sin') AS hour_sin_s,
  max(mean) FILTER (WHERE "column" = 'hour_cos') AS hour_cos_m, max(scale) FILTER (WHERE "column" = 'hour_cos') AS hour_cos_s,
  max(mean) FILTER (WHERE "column" = 'dow_sin') AS dow_sin_m, max(scale) FILTER (WHERE "column" = 'dow_sin') AS dow_sin_s,
  max(mean) FILTER (WHERE "column" = 'dow_cos') AS dow_cos_m, max(scale) FILTER (WHERE "column" = 'dow_cos') AS dow_cos_s,
  max(mean) FILTER (WHERE "column" = 'month_sin') AS month_sin_m, max(scale) FILTER (WHERE "column" = 'month_sin') AS month_sin_s,
  max(mean) FILTER (WHERE "column" = 'month_cos') AS month_cos_m, max(scale) FILTER (WHERE "column" = 'month_cos') AS month_cos_s,
  max(mean) FILTER (WHERE "column" = 'hour') AS hour_m, max(scale) FILTER (WHERE "column" = 'hour') AS hour_s,
  max(mean) FILTER (WHERE "column" = 'dow') AS dow_m, max(scale) FILTER (WHERE "column" = 'dow') AS dow_s,
  max(mean) FILTER (WHERE "column" = 'month') AS month_m, max(scale) FILTER (WHERE "column" = 'month') AS month_s
  FROM cs)
SELECT p.unique_id, p.ds,
  (CAST(p.y AS DOUBLE) - ts.center) / ts.scale AS y,
  (p.FH - w.FH_m) / w.FH_s AS FH, (p.FF - w.FF_m) / w.FF_s AS FF, (p.FX - w.FX_m) / w.FX_s AS FX,
  (p.U - w.U_m) / w.U_s AS U, (p.P - w.P_m) / w.P_s AS P, (p.Q - w.Q_m) / w.Q_s AS Q, (p.RH - w.RH_m) / w.RH_s AS RH,
  (p.hour_sin - w.hour_sin_m) / w.hour_sin_s AS hour_sin, (p.hour_cos - w.hour_cos_m) / w.hour_cos_s AS hour_cos,
  (p.dow_sin - w.dow_sin_m) / w.dow_sin_s AS dow_sin, (p.dow_cos - w.dow_cos_m) / w.dow_cos_s AS dow_cos,
  (p.month_sin - w.month_sin_m) / w.month_sin_s AS month_sin, (p.month_cos - w.month_cos_m) / w.month_cos_s AS month_cos,
  (p.hour - w.hour_m) / w.hour_s AS hour, (p.dow - w.dow_m) / w.dow_s AS dow, (p.month - w.month_m) / w.month_s AS month
FROM panel p JOIN ts USING (unique_id), w
