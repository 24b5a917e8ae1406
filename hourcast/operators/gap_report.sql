-- Runs of consecutive missing whole hours strictly inside each station's on-grid span.
WITH h AS (SELECT DISTINCT STN, ds FROM observations WHERE epoch_us(ds) % 3600000000 = 0),
n AS (SELECT STN, ds, lead(ds) OVER (PARTITION BY STN ORDER BY ds) AS next_ds FROM h)
SELECT STN, ds + INTERVAL 1 HOUR AS gap_start, next_ds - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', ds, next_ds) - 1 AS gap_hours
FROM n WHERE date_diff('hour', ds, next_ds) > 1
