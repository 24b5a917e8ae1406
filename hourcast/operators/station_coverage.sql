-- Per-station on-grid span, hours present and missing, kept hours with a known temperature.
WITH g AS (SELECT * FROM observations WHERE epoch_us(ds) % 3600000000 = 0),
kept AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY STN, ds ORDER BY ingest_order) = 1),
s AS (
  SELECT STN, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS present_hours,
         count(*) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) AS known_y_hours
  FROM kept GROUP BY STN
),
r AS (SELECT STN, count(*) AS on_grid_rows FROM g GROUP BY STN)
SELECT s.STN, first_ds, last_ds,
       date_diff('hour', first_ds, last_ds) + 1 AS expected_hours,
       present_hours,
       date_diff('hour', first_ds, last_ds) + 1 - present_hours AS missing_hours,
       known_y_hours,
       on_grid_rows - present_hours AS extra_rows
FROM s JOIN r USING (STN)
