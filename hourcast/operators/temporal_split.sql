-- Every panel row labelled train, validation or test by the global cutoffs.
WITH panel AS ({{station_panel}}),
idx AS (SELECT unique_id, ds, date_diff('hour', min(ds) OVER (), ds) AS time_idx FROM panel),
g AS (SELECT max(time_idx) AS m FROM idx),
c1 AS (SELECT m, m - 168 AS t0, greatest(m - 336, 192) AS val_cut FROM g),
c2 AS (SELECT m, val_cut, greatest(t0, val_cut + 24) AS t1 FROM c1),
cut AS (SELECT m, val_cut, CASE WHEN t1 >= m THEN m - 24 ELSE t1 END AS test_cut FROM c2)
SELECT unique_id, ds, time_idx,
  CASE WHEN time_idx <= val_cut THEN 'train' WHEN time_idx <= test_cut THEN 'validation' ELSE 'test' END AS split
FROM idx, cut
