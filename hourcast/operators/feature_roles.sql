-- Calendar-only model input view with the station statics.
WITH panel AS ({{station_panel}}),
ts AS ({{target_stats}})
SELECT p.unique_id, p.ds, date_diff('hour', min(p.ds) OVER (), p.ds) AS time_idx, CAST(p.y AS DOUBLE) AS y,
  CAST(hour_sin AS DOUBLE) AS hour_sin, CAST(hour_cos AS DOUBLE) AS hour_cos, CAST(dow_sin AS DOUBLE) AS dow_sin,
  CAST(dow_cos AS DOUBLE) AS dow_cos, CAST(month_sin AS DOUBLE) AS month_sin, CAST(month_cos AS DOUBLE) AS month_cos,
  CAST(hour AS DOUBLE) AS hour, CAST(dow AS DOUBLE) AS dow, CAST(month AS DOUBLE) AS month,
  168 AS encoder_length, ts.center AS y_center, ts.scale AS y_scale
FROM panel p JOIN ts USING (unique_id)
