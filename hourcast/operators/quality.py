"""Data-quality profiles of the raw observation feed.

All of these are aggregates with map-side combine: rows are first reduced per
(station, timestamp[, ingest order]) and only the reduced rows are shuffled, so a
station that delivers a third of all rows costs no more than its distinct
timestamps.  Window functions run only over one row per distinct timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.config import WEATHER
from hourcast.functions.numeric import known
from hourcast.functions.timecols import add_hours, hours_between, on_the_hour

_SECONDS_PER_DAY = 86_400


def _first_order_ahead(per_time: DataFrame) -> DataFrame:
    """Per (STN, ds): its counts and the smallest ingest order among the station's rows at ds + 24 h or later.

    Split so that no task holds a whole station: rows in the day containing
    ds + 24 h are searched with a running minimum partitioned by (station, day),
    and all later days through a running minimum over one row per station-day.
    """
    secs = (F.col("ds") - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).cast("interval second").cast("bigint")
    day = F.floor(secs / _SECONDS_PER_DAY)
    real = per_time.select(
        "STN", "ds", secs.alias("t"), day.alias("day"), F.col("min_order").alias("io"), F.lit(False).alias("query"),
        F.lit(None).cast("long").alias("min_order"), F.lit(None).cast("long").alias("orders"),
    )
    target = secs + _SECONDS_PER_DAY
    queries = per_time.select(
        "STN", "ds", target.alias("t"), F.floor(target / _SECONDS_PER_DAY).alias("day"), F.lit(None).cast("long").alias("io"),
        F.lit(True).alias("query"), "min_order", "orders",
    )
    points = real.unionByName(queries)
    # Same day: descending time, real rows before a query at the same instant.
    same_day = Window.partitionBy("STN", "day").orderBy(F.col("t").desc(), F.col("query").asc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    within = points.select(
        "STN", "ds", "day", "query", "min_order", "orders", F.min("io").over(same_day).alias("_within")
    ).where("query")
    # Later days: one row per station-day (query days included), running minimum over larger days.
    days = points.groupBy("STN", "day").agg(F.min("io").alias("_day_min"))
    later = Window.partitionBy("STN").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("STN", "day", F.min("_day_min").over(later).alias("_after"))
    joined = within.join(days, ["STN", "day"], "left")
    return joined.select("STN", "ds", "min_order", "orders", F.least("_within", "_after").alias("first_order_ahead"))


def observation_quality(obs: DataFrame) -> DataFrame:
    """Per station: volume, exact copies, revisions, off-grid, late and missing values."""
    missing_cov = sum((~known(c)).cast("int") for c in WEATHER)
    # Level 1: one row per delivered reading (identical copies share an ingest order).
    per_reading = obs.groupBy("STN", "ds", "ingest_order").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("y").isNull().cast("long")).alias("null_y"),
        F.sum(F.isnan("y").cast("long")).alias("nan_y"),
        F.sum(missing_cov).alias("missing_cov"),
    )
    # Level 2: one row per station timestamp.  A reading is late when a row of the
    # same station at least 24 hours later was delivered first.
    per_time = per_reading.groupBy("STN", "ds").agg(
        F.min("ingest_order").alias("min_order"),
        F.count(F.lit(1)).alias("orders"),
    )
    per_time = _first_order_ahead(per_time)
    # A timestamp is revised when it was delivered under several ingest orders;
    # its earliest reading carries the mark so each timestamp counts once.
    revised_mark = (F.col("orders") > 1) & (F.col("ingest_order") == F.col("min_order"))
    late = (
        per_reading.join(per_time, ["STN", "ds"])
        .groupBy("STN")
        .agg(
            F.sum(F.when(F.col("ingest_order") > F.col("first_order_ahead"), F.col("n")).otherwise(0)).alias(
                "late_rows"
            ),
            F.sum(revised_mark.cast("long")).alias("revised_times"),
            F.count(F.lit(1)).alias("distinct_orders"),
            F.sum("n").alias("rows"),
            F.sum(F.when(on_the_hour("ds"), 0).otherwise(F.col("n"))).alias("off_grid"),
            F.sum("null_y").alias("null_y"),
            F.sum("nan_y").alias("nan_y"),
            F.sum("missing_cov").alias("missing_covariates"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )
    return late.select(
        "STN",
        "rows",
        (F.col("rows") - F.col("distinct_orders")).alias("exact_copies"),
        "off_grid",
        "revised_times",
        "null_y",
        "nan_y",
        F.col("missing_covariates").cast("long").alias("missing_covariates"),
        F.col("late_rows").cast("long").alias("late_rows"),
        "first_ds",
        "last_ds",
    )


def _on_grid_hours(obs: DataFrame) -> DataFrame:
    """One row per on-grid (STN, ds): rows delivered and whether the kept reading has a known y."""
    return (
        obs.where(on_the_hour("ds"))
        .groupBy("STN", "ds")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min_by(known("y"), "ingest_order").alias("kept_known_y"),
        )
    )


def station_coverage(obs: DataFrame) -> DataFrame:
    """Per station: hourly span, hours present, missing, with known temperature, extra rows."""
    hours = _on_grid_hours(obs)
    agg = hours.groupBy("STN").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("present_hours"),
        F.sum(F.col("kept_known_y").cast("long")).alias("known_y_hours"),
        F.sum("rows").alias("on_grid_rows"),
    )
    expected = hours_between("first_ds", "last_ds") + 1
    return agg.select(
        "STN",
        "first_ds",
        "last_ds",
        expected.alias("expected_hours"),
        "present_hours",
        (expected - F.col("present_hours")).alias("missing_hours"),
        "known_y_hours",
        (F.col("on_grid_rows") - F.col("present_hours")).alias("extra_rows"),
    )


def gap_report(obs: DataFrame) -> DataFrame:
    """Every maximal run of missing whole hours strictly inside a station's span."""
    hours = obs.where(on_the_hour("ds")).select("STN", "ds").distinct()
    w = Window.partitionBy("STN").orderBy("ds")
    nxt = hours.select("STN", "ds", F.lead("ds").over(w).alias("next_ds"))
    gap = hours_between("ds", "next_ds") - 1
    return nxt.where(gap > 0).select(
        "STN",
        add_hours("ds", 1).alias("gap_start"),
        add_hours("next_ds", -1).alias("gap_end"),
        gap.alias("gap_hours"),
    )


def station_summary(stations: DataFrame, obs: DataFrame, prefix: str = "ST_") -> DataFrame:
    """Station directory with feed volume, coverage span and panel size.

    The panel of a station holds every hour of its on-grid span when at least
    one kept reading has a known temperature, and nothing otherwise, so its size
    comes from the coverage aggregate without building the panel.
    """
    volume = obs.groupBy(F.col("STN").alias("_vol_stn")).agg(F.count(F.lit(1)).alias("observed_rows"))
    cov = station_coverage(obs).select(
        F.col("STN").alias("_cov_stn"),
        "first_ds",
        "last_ds",
        F.when(F.col("known_y_hours") > 0, F.col("expected_hours")).otherwise(0).alias("panel_hours"),
    )
    s = stations.select(
        "stn",
        F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", "").alias("name"),
        "network",
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_location"),
    )
    joined = s.join(volume, F.col("stn") == F.col("_vol_stn"), "left")
    joined = joined.join(cov, F.col("stn") == F.col("_cov_stn"), "left")
    return joined.select(
        "stn",
        "name",
        "network",
        "has_location",
        F.coalesce("observed_rows", F.lit(0)).cast("long").alias("observed_rows"),
        F.coalesce("panel_hours", F.lit(0)).cast("long").alias("panel_hours"),
        "first_ds",
        "last_ds",
    )
