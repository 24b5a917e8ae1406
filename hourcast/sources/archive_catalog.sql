-- Landed archives whose file name is obs_<STN>_<yyyymmdd>-<yyyymmdd>.zip with real dates (all stations and periods).
WITH n AS (
  SELECT path, length, regexp_extract(path, '([^/]*)$', 1) AS name FROM station_archives
),
m AS (
  SELECT path, length,
    TRY_CAST(regexp_extract(name, '^obs_([0-9]+)_([0-9]{8})-([0-9]{8})\.zip$', 1) AS BIGINT) AS stn,
    CAST(try_strptime(regexp_extract(name, '^obs_([0-9]+)_([0-9]{8})-([0-9]{8})\.zip$', 2), '%Y%m%d') AS DATE) AS first_day,
    CAST(try_strptime(regexp_extract(name, '^obs_([0-9]+)_([0-9]{8})-([0-9]{8})\.zip$', 3), '%Y%m%d') AS DATE) AS last_day
  FROM n WHERE regexp_matches(name, '^obs_([0-9]+)_([0-9]{8})-([0-9]{8})\.zip$')
)
SELECT path, stn, first_day, last_day, length FROM m
WHERE stn IS NOT NULL AND first_day IS NOT NULL AND last_day IS NOT NULL
