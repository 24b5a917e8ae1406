-- Whole hours since the earliest panel timestamp.
WITH panel AS ({{station_panel}})
SELECT unique_id, ds, date_diff('hour', min(ds) OVER (), ds) AS time_idx FROM panel
