-- One row per full window and step with its split, target hour and target value.
WITH panel AS ({{station_panel}}),
idx AS (SELECT unique_id, ds, CAST(y AS DOUBLE) AS y, date_diff('hour', min(ds) OVER (), ds) AS time_idx FROM panel),
g AS (SELECT max(time_idx) AS m FROM idx),
c1 AS (SELECT m, m - 168 AS t0, greatest(m - 336, 192) AS val_cut FROM g),
c2 AS (SELECT m, val_cut, greatest(t0, val_cut + 24) AS t1 FROM c1),
cut AS (SELECT m, val_cut, CASE WHEN t1 >= m THEN m - 24 ELSE t1 END AS test_cut FROM c2),
win AS (
  SELECT unique_id, time_idx AS c, ds,
         count(*) OVER (PARTITION BY unique_id ORDER BY time_idx RANGE BETWEEN 167 PRECEDING AND 24 FOLLOWING) AS covered
  FROM idx
),
lab AS (
  SELECT w.unique_id, w.c, w.ds,
    CASE WHEN w.c >= 167 AND w.c + 24 <= cut.val_cut THEN 'train'
         WHEN w.c >= cut.val_cut AND w.c + 24 <= cut.test_cut THEN 'validation'
         WHEN w.c >= cut.test_cut AND w.c + 24 <= cut.m THEN 'test' END AS split
  FROM win w, cut WHERE w.covered = 192
)
SELECT l.unique_id, l.c AS cutoff, CAST(s AS INTEGER) AS step, l.split, l.ds + s * INTERVAL 1 HOUR AS ds, i.y
FROM lab l, range(1, 25) t(s)
JOIN idx i ON i.unique_id = l.unique_id AND i.time_idx = l.c + s
WHERE l.split IS NOT NULL
