-- Global validation and test cutoffs (E=168, H=24, N=7) with the three clamps, one row per station.
WITH panel AS ({{station_panel}}),
idx AS (SELECT unique_id, ds, date_diff('hour', min(ds) OVER (), ds) AS time_idx FROM panel),
g AS (SELECT max(time_idx) AS m FROM idx),
c1 AS (SELECT m, m - 168 AS t0, greatest(m - 336, 192) AS val_cut FROM g),
c2 AS (SELECT m, val_cut, greatest(t0, val_cut + 24) AS t1 FROM c1),
c3 AS (SELECT m, val_cut, CASE WHEN t1 >= m THEN m - 24 ELSE t1 END AS test_cut FROM c2)
SELECT s.unique_id, c3.m AS max_idx, c3.val_cut, c3.test_cut
FROM (SELECT DISTINCT unique_id FROM idx) s, c3
