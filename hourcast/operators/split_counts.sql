-- Full windows per split and station, found by counting the panel hours each window covers.
WITH panel AS ({{station_panel}}),
idx AS (SELECT unique_id, ds, date_diff('hour', min(ds) OVER (), ds) AS time_idx FROM panel),
g AS (SELECT max(time_idx) AS m FROM idx),
c1 AS (SELECT m, m - 168 AS t0, greatest(m - 336, 192) AS val_cut FROM g),
c2 AS (SELECT m, val_cut, greatest(t0, val_cut + 24) AS t1 FROM c1),
cut AS (SELECT m, val_cut, CASE WHEN t1 >= m THEN m - 24 ELSE t1 END AS test_cut FROM c2),
win AS (
  SELECT unique_id, time_idx AS c,
         count(*) OVER (PARTITION BY unique_id ORDER BY time_idx RANGE BETWEEN 167 PRECEDING AND 24 FOLLOWING) AS covered
  FROM idx
),
lab AS (
  SELECT w.unique_id,
    CASE WHEN w.c >= 167 AND w.c + 24 <= cut.val_cut THEN 'train'
         WHEN w.c >= cut.val_cut AND w.c + 24 <= cut.test_cut THEN 'validation'
         WHEN w.c >= cut.test_cut AND w.c + 24 <= cut.m THEN 'test' END AS split
  FROM win w, cut WHERE w.covered = 192
)
SELECT s.unique_id,
  count(*) FILTER (WHERE split = 'train') AS n_train,
  count(*) FILTER (WHERE split = 'validation') AS n_validation,
  count(*) FILTER (WHERE split = 'test') AS n_test,
  (count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'validation') > 0
   AND count(*) FILTER (WHERE split = 'test') > 0) AS ok
FROM (SELECT DISTINCT unique_id FROM idx) s LEFT JOIN lab l USING (unique_id)
GROUP BY s.unique_id
