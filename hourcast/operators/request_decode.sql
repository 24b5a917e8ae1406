-- Request bodies decoded by JSON type: horizon, model and the stably sorted series, or an error row.
WITH v AS (
  SELECT request_id, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body FROM forecast_requests
),
r AS (
  SELECT request_id, CASE WHEN coalesce(json_type(body) = 'OBJECT', false) THEN body END AS body,
         coalesce(json_type(body) = 'OBJECT', false) AS obj
  FROM v
),
f AS (
  SELECT request_id, obj,
    CASE WHEN obj AND json_type(body, '$.h') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.h') AS BIGINT) END AS h1,
    CASE WHEN obj AND json_type(body, '$.horizon_hours') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.horizon_hours') AS BIGINT) END AS h2,
    CASE WHEN obj AND json_type(body, '$.model') = 'VARCHAR' THEN json_extract_string(body, '$.model') END AS model,
    CASE WHEN obj AND json_type(body, '$.series') = 'ARRAY' THEN json_extract(body, '$.series') END AS series
  FROM r
),
p AS (
  SELECT request_id, i, json_extract(series, '$[' || i || ']') AS pt
  FROM (SELECT request_id, series, unnest(range(CAST(json_array_length(series) AS BIGINT))) AS i FROM f WHERE series IS NOT NULL)
),
pv AS (
  SELECT request_id, i,
    CASE WHEN json_type(pt) = 'OBJECT' AND json_type(pt, '$.ds') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(pt, '$.ds'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(json_extract_string(pt, '$.ds'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ds,
    CASE WHEN json_type(pt) = 'OBJECT' AND json_type(pt, '$.y') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pt, '$.y') AS DOUBLE) END AS y
  FROM p
),
bad AS (SELECT request_id, count(*) FILTER (WHERE ds IS NULL) AS n_bad, count(*) AS n FROM pv GROUP BY request_id),
e AS (
  SELECT f.request_id, f.model, CAST(coalesce(f.h1, f.h2, 24) AS INTEGER) AS h,
    CASE WHEN NOT f.obj THEN 'invalid json'
         WHEN f.series IS NULL OR coalesce(b.n, 0) = 0 THEN 'payload.series is required'
         WHEN b.n_bad > 0 THEN 'invalid series' END AS error
  FROM f LEFT JOIN bad b USING (request_id)
)
SELECT e.request_id, NULL::VARCHAR AS error, e.model, e.h,
       CAST(row_number() OVER (PARTITION BY e.request_id ORDER BY pv.ds, pv.i) - 1 AS INTEGER) AS position,
       pv.ds, pv.y
FROM e JOIN pv USING (request_id) WHERE e.error IS NULL
UNION ALL
SELECT request_id, error, NULL, NULL, NULL, NULL, NULL FROM e WHERE error IS NOT NULL
