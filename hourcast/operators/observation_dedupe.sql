-- One row per (STN, ds): the reading with the smallest ingest_order.
SELECT STN, ds, ingest_order, y, FH, FF, FX, U, P, Q, RH
FROM observations
QUALIFY row_number() OVER (PARTITION BY STN, ds ORDER BY ingest_order) = 1
