-- Station directory with feed volume, on-grid span and panel size.
WITH g AS (SELECT * FROM observations WHERE epoch_us(ds) % 3600000000 = 0),
kept AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY STN, ds ORDER BY ingest_order) = 1),
cov AS (
  SELECT STN, min(ds) AS first_ds, max(ds) AS last_ds,
         CASE WHEN count(*) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) > 0
              THEN date_diff('hour', min(ds), max(ds)) + 1 ELSE 0 END AS panel_hours
  FROM kept GROUP BY STN
),
vol AS (SELECT STN, count(*) AS observed_rows FROM observations GROUP BY STN)
SELECT s.stn, regexp_replace(s.name, '^\s+|\s+$', '', 'g') AS name, s.network,
       (s.latitude IS NOT NULL AND s.longitude IS NOT NULL) AS has_location,
       coalesce(v.observed_rows, 0) AS observed_rows, coalesce(c.panel_hours, 0) AS panel_hours,
       c.first_ds, c.last_ds
FROM stations s LEFT JOIN vol v ON v.STN = s.stn LEFT JOIN cov c ON c.STN = s.stn
