-- Per-station mean and sample sd of y over training rows; medians for stations without any.
WITH panel AS ({{station_panel}}),
idx AS (SELECT unique_id, ds, y, date_diff('hour', min(ds) OVER (), ds) AS time_idx FROM panel),
g AS (SELECT max(time_idx) AS m FROM idx),
cut AS (SELECT greatest(m - 336, 192) AS val_cut FROM g),
st AS (
  SELECT unique_id, count(*) AS n_train, avg(CAST(y AS DOUBLE)) AS center,
         CASE WHEN stddev_samp(CAST(y AS DOUBLE)) IS NULL OR stddev_samp(CAST(y AS DOUBLE)) = 0 THEN 1.0
              ELSE stddev_samp(CAST(y AS DOUBLE)) END AS scale
  FROM idx, cut WHERE time_idx <= val_cut GROUP BY unique_id
),
med AS (SELECT median(center) AS mc, median(scale) AS ms FROM st)
SELECT s.unique_id, coalesce(st.n_train, 0) AS n_train, coalesce(st.center, med.mc) AS center,
       coalesce(st.scale, med.ms) AS scale
FROM (SELECT DISTINCT unique_id FROM idx) s LEFT JOIN st USING (unique_id), med
