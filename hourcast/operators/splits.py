"""Time index, split cutoffs, split labels and the normalising statistics.

A panel built by ``station_panel`` is gap-free, so per series the time index is
a contiguous range ``first_idx .. last_idx``.  Window existence and window counts
therefore follow from one row of bounds per series, and every per-row step is a
join against that small table (broadcast by adaptive execution when it is
small) instead of another pass of window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import CALENDAR, COVARIATES, DEFAULT_SPEC, WEATHER, ForecastSpec
from hourcast.operators.common import attach_scalars
from hourcast.functions.timecols import hours_between


def series_bounds(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per series: first/last ds, the time origin, first/last index, M and the two cutoffs.

    Everything comes from one aggregate of the panel; the global origin and the
    global M are one-row aggregates of that small table.
    """
    b = panel.groupBy("unique_id").agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
    if spec.per_key:
        b = b.withColumn("origin", F.col("first_ds"))
    else:
        b = attach_scalars(b, b.agg(F.min("first_ds").alias("origin")))
    b = b.select(
        "unique_id",
        "first_ds",
        "last_ds",
        "origin",
        hours_between("origin", "first_ds").alias("first_idx"),
        hours_between("origin", "last_ds").alias("last_idx"),
    )
    if spec.per_key:
        b = b.withColumn("max_idx", F.col("last_idx"))
    else:
        b = attach_scalars(b, b.agg(F.max("last_idx").alias("max_idx")))
    val_cut, test_cut = clamp_cutoffs(F.col("max_idx"), spec)
    return b.select("*", val_cut.alias("val_cut"), test_cut.alias("test_cut"))


def index_rows(panel: DataFrame, bounds: DataFrame) -> DataFrame:
    """Panel rows with ``time_idx`` and their series' bounds (a join against one row per series)."""
    return panel.join(bounds, "unique_id").withColumn("time_idx", hours_between("origin", "ds"))


def with_time_index(panel: DataFrame, per_key: bool = False) -> DataFrame:
    """Add ``time_idx``: whole hours since the earliest ds of the panel (or of the series)."""
    origins = series_bounds(panel, ForecastSpec(per_key=per_key)).select("unique_id", "origin")
    return index_rows(panel, origins).drop("origin")


def time_index(panel: DataFrame, per_key: bool = False) -> DataFrame:
    return with_time_index(panel, per_key).select("unique_id", "ds", "time_idx")


def clamp_cutoffs(max_idx, spec: ForecastSpec):
    """Validation and test cutoffs from the largest index M, with the three clamps in order."""
    e, h, n = spec.encoder_hours, spec.horizon, spec.n_windows
    test_cut = max_idx - h * n
    val_cut = F.greatest(max_idx - 2 * h * n, F.lit(e + h).cast("long"))
    test_cut = F.greatest(test_cut, val_cut + h)
    test_cut = F.when(test_cut >= max_idx, max_idx - h).otherwise(test_cut)
    return val_cut, test_cut


def split_cutoffs(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    b = series_bounds(panel, spec)
    return b.select("unique_id", "max_idx", "val_cut", "test_cut")


def window_split(cutoff, b, spec: ForecastSpec):
    """Split label of a full window with cutoff ``cutoff`` (NULL when it belongs to none)."""
    e, h = spec.encoder_hours, spec.horizon
    exists = (cutoff - (e - 1) >= b["first_idx"]) & (cutoff + h <= b["last_idx"])
    return (
        F.when(~exists, F.lit(None).cast("string"))
        .when((cutoff >= e - 1) & (cutoff + h <= b["val_cut"]), "train")
        .when((cutoff >= b["val_cut"]) & (cutoff + h <= b["test_cut"]), "validation")
        .when((cutoff >= b["test_cut"]) & (cutoff + h <= b["max_idx"]), "test")
    )


def split_counts(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC, strict: bool = False) -> DataFrame:
    """Full windows per split and series, counted from the index ranges.

    A window with cutoff c exists when c-E+1 >= first_idx and c+H <= last_idx;
    each split is an interval of c, so its count is the size of an intersection.
    """
    e, h = spec.encoder_hours, spec.horizon
    b = series_bounds(panel, spec)
    lo_exist = F.col("first_idx") + (e - 1)
    hi_exist = F.col("last_idx") - h

    def count(lo, hi):
        return F.greatest(F.least(hi, hi_exist) - F.greatest(lo, lo_exist) + 1, F.lit(0)).cast("long")

    out = b.select(
        "unique_id",
        count(F.lit(e - 1).cast("long"), F.col("val_cut") - h).alias("n_train"),
        count(F.col("val_cut"), F.col("test_cut") - h).alias("n_validation"),
        count(F.col("test_cut"), F.col("max_idx") - h).alias("n_test"),
    )
    out = out.withColumn("ok", (F.col("n_train") > 0) & (F.col("n_validation") > 0) & (F.col("n_test") > 0))
    if strict:
        bad = out.where(~F.col("ok")).select("unique_id").orderBy("unique_id").collect()
        if bad:
            names = ", ".join(r["unique_id"] for r in bad)
            raise ValueError(f"series with an empty split: {names}")
    return out


def temporal_split(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    j = index_rows(panel, series_bounds(panel, spec))
    label = (
        F.when(F.col("time_idx") <= F.col("val_cut"), "train")
        .when(F.col("time_idx") <= F.col("test_cut"), "validation")
        .otherwise("test")
    )
    return j.select("unique_id", "ds", "time_idx", label.alias("split"))


def training_rows(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Panel rows with time_idx <= val_cut."""
    j = index_rows(panel, series_bounds(panel, spec))
    return j.where(F.col("time_idx") <= F.col("val_cut")).select(*panel.columns, "time_idx")


def _unit_scale(sd):
    return F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)


def target_stats(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series n_train, centre (mean) and scale (sample sd) of y over training rows.

    Series without training rows take the medians of centre and scale over the
    series that have them.
    """
    train = training_rows(panel, spec)
    stats = train.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(F.col("y").cast("double")).alias("center"),
        _unit_scale(F.stddev_samp(F.col("y").cast("double"))).alias("scale"),
    )
    medians = stats.agg(
        F.percentile("center", 0.5).alias("_med_center"),
        F.percentile("scale", 0.5).alias("_med_scale"),
    )
    series = panel.select("unique_id").distinct()
    joined = attach_scalars(series.join(stats, "unique_id", "left"), medians)
    return joined.select(
        "unique_id",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("center", "_med_center").alias("center"),
        F.coalesce("scale", "_med_scale").alias("scale"),
    )


def covariate_stats(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean and population sd of every covariate over pooled training rows (zero sd -> 1)."""
    train = training_rows(panel, spec)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in COVARIATES:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), _unit_scale(F.stddev_pop(x)).alias(f"s_{c}")]
    wide = train.agg(*aggs)
    pairs = ", ".join(f"'{c}', m_{c}, s_{c}" for c in COVARIATES)
    return wide.selectExpr("n", f"stack({len(COVARIATES)}, {pairs}) AS (column, mean, scale)").select(
        "column", "n", "mean", "scale"
    )


def covariate_stats_wide(cov_stats: DataFrame) -> DataFrame:
    """The 16-row covariate statistics as one row of ``m_<col>`` and ``s_<col>`` columns."""
    aggs = []
    for c in COVARIATES:
        aggs += [
            F.max(F.when(F.col("column") == c, F.col("mean"))).alias(f"m_{c}"),
            F.max(F.when(F.col("column") == c, F.col("scale"))).alias(f"s_{c}"),
        ]
    return cov_stats.agg(*aggs)


def scaled_panel(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Standardise every panel row with training statistics: y per series, covariates per column."""
    ts = target_stats(panel, spec).select("unique_id", "center", "scale")
    wide = covariate_stats_wide(covariate_stats(panel, spec))
    j = attach_scalars(panel.join(ts, "unique_id"), wide)
    return j.select(
        "unique_id",
        "ds",
        ((F.col("y").cast("double") - F.col("center")) / F.col("scale")).alias("y"),
        *[((F.col(c).cast("double") - F.col(f"m_{c}")) / F.col(f"s_{c}")).alias(c) for c in COVARIATES],
    )


def feature_roles(panel: DataFrame, role: str = "calendar", spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Model input view: target, known-future covariates by role, and series statics.

    ``role='calendar'`` keeps observed weather out of the known-future inputs;
    ``role='all'`` also passes the seven weather columns as known-future inputs.
    """
    if role not in ("calendar", "all"):
        raise ValueError("role must be 'calendar' or 'all'")
    future = list(CALENDAR) + (list(WEATHER) if role == "all" else [])
    ts = target_stats(panel, spec).select("unique_id", F.col("center").alias("y_center"), F.col("scale").alias("y_scale"))
    j = index_rows(panel, series_bounds(panel, spec).select("unique_id", "origin")).join(ts, "unique_id")
    return j.select(
        "unique_id",
        "ds",
        "time_idx",
        F.col("y").cast("double").alias("y"),
        *[F.col(c).cast("double").alias(c) for c in future],
        F.lit(spec.encoder_hours).cast("int").alias("encoder_length"),
        "y_center",
        "y_scale",
    )
