-- Seven 24-hour folds per station ending at its last hour, kept when the cutoff hour is in the panel.
WITH panel AS ({{station_panel}}),
idx AS (SELECT unique_id, ds, date_diff('hour', min(ds) OVER (), ds) AS time_idx FROM panel),
b AS (SELECT unique_id, max(time_idx) AS m, max(ds) AS last_ds FROM idx GROUP BY unique_id),
f AS (
  SELECT b.unique_id, CAST(k AS INTEGER) AS fold, b.m - k * 24 AS cutoff, b.last_ds - k * 24 * INTERVAL 1 HOUR AS cutoff_ds
  FROM b, range(1, 8) t(k)
)
SELECT f.unique_id, f.fold, CAST(s AS INTEGER) AS step, f.cutoff, f.cutoff_ds, f.cutoff_ds + s * INTERVAL 1 HOUR AS target_ds
FROM f JOIN idx i ON i.unique_id = f.unique_id AND i.time_idx = f.cutoff, range(1, 25) u(s)
