"""From raw observations to a gap-free hourly panel per station.

Order of work: drop off-grid rows, treat NaN as missing, keep the first delivery
per station-hour, insert the missing hours between the first and last kept hour,
add calendar features, fill covariates (forward, then backward, then 0) and
interpolate the temperature linearly in time (flat beyond the known ends).

Partitioning: after the dedupe aggregate the rows are shuffled once by series and time
block.  Fills look for known values inside the block first and take what is missing from
a small table of block ends, so one task sorts a block's hours at most, however long a
series is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourcast.config import CALENDAR, MEASURES, PANEL_COLUMNS, WEATHER
from hourcast.functions.calendar import calendar_columns
from hourcast.functions.numeric import nan_to_null
from hourcast.functions.timecols import add_hours, epoch_hours, hours_between, on_the_hour
from hourcast.operators.common import spread
from hourcast.operators.dedupe import keep_first_delivery

BLOCK_HOURS = 366 * 24  # hours of a series that one task sorts at once


def kept_hourly_rows(
    obs: DataFrame,
    prefix: str = "ST_",
    order: str | Column = "ingest_order",
    station: str = "STN",
) -> DataFrame:
    """On-grid rows, NaN as NULL, first delivery per station-hour, with ``unique_id``.

    Columns: unique_id, ds and the eight measures.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    cleaned = obs.where(on_the_hour("ds")).select(
        F.col(station).alias("_station"),
        "ds",
        order_col.alias("_order"),
        *[nan_to_null(c).alias(c) for c in MEASURES],
    )
    kept = keep_first_delivery(cleaned, keys=("_station", "ds"), order="_order")
    return kept.select(F.concat(F.lit(prefix), F.col("_station").cast("string")).alias("unique_id"), "ds", *MEASURES)


def in_blocks(kept: DataFrame, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Kept rows by series and time block, with what lies beyond their block.

    ``_next_ds`` is the first kept hour after the block.  ``_before`` and ``_after`` hold, for
    every measure, the nearest known value outside the block, and for the target also its hour.
    """
    # Both sides of the join below read this one shuffle.  Without the filter, the join would add it
    # to one side alone, and the rows would be read and deduplicated twice.
    rows = kept.withColumn("_block", F.floor(epoch_hours("ds") / block_hours)).where("unique_id is not null and _block is not null")
    rows = spread(rows, "unique_id", "_block")
    known_at = {c: F.when(F.col(c).isNotNull(), F.col("ds")) for c in MEASURES}
    ends = rows.groupBy("unique_id", "_block").agg(
        F.min("ds").alias("_first_ds"),
        F.min(known_at["y"]).alias("first_t"),
        F.max(known_at["y"]).alias("last_t"),
        *[F.min_by(c, known_at[c]).alias(f"first_{c}") for c in MEASURES],
        *[F.max_by(c, known_at[c]).alias(f"last_{c}") for c in MEASURES],
    )
    # One row per block is left, so a series' blocks are few.
    series = Window.partitionBy("unique_id")
    earlier = series.orderBy(F.col("_block").asc()).rowsBetween(Window.unboundedPreceding, -1)
    later = series.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = ["t", *MEASURES]
    borders = ends.select(
        "unique_id",
        "_block",
        F.lead("_first_ds").over(series.orderBy(F.col("_block").asc())).alias("_next_ds"),
        F.struct(*[F.last(f"last_{c}", ignorenulls=True).over(earlier).alias(c) for c in carried]).alias("_before"),
        F.struct(*[F.last(f"first_{c}", ignorenulls=True).over(later).alias(c) for c in carried]).alias("_after"),
    )
    # Shuffling the borders to the rows, which are partitioned by these keys, leaves the rows where they are.
    return rows.join(borders.hint("shuffle_hash"), ["unique_id", "_block"])


def _block_windows() -> tuple[WindowSpec, WindowSpec]:
    """The hours of a block in ascending and in descending order."""
    block = Window.partitionBy("unique_id", "_block")
    return block.orderBy(F.col("ds").asc()), block.orderBy(F.col("ds").desc())


def _hours_to_next() -> Column:
    """0 for the kept hour itself, then 1, 2, ... for each missing hour up to the next kept one."""
    following = F.coalesce(F.lead("ds").over(_block_windows()[0]), F.col("_next_ds"))
    gap = F.coalesce(hours_between("ds", following) - 1, F.lit(0).cast("bigint"))
    return F.sequence(F.lit(0).cast("bigint"), gap)


def hourly_grid(kept: DataFrame) -> DataFrame:
    """Every whole hour from each series' first to last kept hour; inserted hours carry NULL measures."""
    hours = in_blocks(kept).withColumn("_hours", _hours_to_next()).select("*", F.explode("_hours").alias("_k"))
    return hours.select(
        "unique_id",
        add_hours("ds", F.col("_k").cast("int")).alias("ds"),
        *[F.when(F.col("_k") == 0, F.col(c)).alias(c) for c in MEASURES],
    )


def _calendar_as_float(ds: str = "ds") -> list[Column]:
    cal = calendar_columns(ds)
    return [cal[c].cast("float").alias(c) for c in CALENDAR]


def fill_and_interpolate(kept: DataFrame, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Insert missing hours and fill every value.

    Covariates: value, else last before, else first after, else 0.  Target: linear in time.
    A missing hour has the covariates of the kept hour before it, so rows are filled first and
    hours inserted after that.  Series whose target is never known are dropped.
    """
    up, down = _block_windows()
    past, future = (w.rowsBetween(Window.unboundedPreceding, 0) for w in (up, down))
    point = F.when(F.col("y").isNotNull(), F.struct(F.col("ds").alias("t"), F.col("y").alias("v")))
    border = lambda side: F.when(F.col(side)["t"].isNotNull(), F.struct(F.col(side)["t"].alias("t"), F.col(side)["y"].alias("v")))
    filled = in_blocks(kept, block_hours).select(
        "unique_id",
        "ds",
        _hours_to_next().alias("_hours"),
        F.coalesce(F.last(point, ignorenulls=True).over(past), border("_before")).alias("_prev"),
        F.coalesce(F.last(point, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, -1)), border("_after")).alias("_next"),
        *[
            F.coalesce(
                F.last(c, ignorenulls=True).over(past),
                F.col("_before")[c],
                F.last(c, ignorenulls=True).over(future),
                F.col("_after")[c],
                F.lit(0.0),
            ).alias(c)
            for c in WEATHER
        ],
    )
    hours = filled.select("*", F.explode("_hours").alias("_k")).withColumn("ds", add_hours("ds", F.col("_k").cast("int")))
    p, n = F.col("_prev"), F.col("_next")
    since = hours_between(p["t"], "ds")
    y = (
        F.when(p.isNull(), n["v"])
        .when(n.isNull() | (since == 0), p["v"])
        .otherwise(p["v"] + (n["v"] - p["v"]) * (since.cast("double") / hours_between(p["t"], n["t"]).cast("double")))
    )
    out = hours.select(
        "unique_id",
        "ds",
        y.cast("float").alias("y"),
        *[F.col(c).cast("float").alias(c) for c in WEATHER],
        *_calendar_as_float(),
    )
    return out.where(F.col("y").isNotNull()).select(*PANEL_COLUMNS)


def station_panel(
    obs: DataFrame,
    prefix: str = "ST_",
    order: str | Column = "ingest_order",
    station: str = "STN",
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """The gap-free hourly panel: unique_id, ds, y and the 16 covariates, all non-null floats."""
    return fill_and_interpolate(kept_hourly_rows(obs, prefix, order, station), block_hours)


def causal_panel(
    obs: DataFrame,
    prefix: str = "ST_",
    order: str | Column = "ingest_order",
    station: str = "STN",
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Panel that never looks ahead: forward fill only, with imputation flags.

    Each value at hour t depends only on rows with ds <= t, except that the grid's
    last hour is the last kept hour.  Hours before the first known temperature are
    dropped.  ``y_imputed`` marks hours without a known temperature and
    ``covariates_imputed`` counts the weather covariates that were carried forward.
    """
    past = _block_windows()[0].rowsBetween(Window.unboundedPreceding, 0)
    inserted = F.col("_k") > 0
    filled = in_blocks(kept_hourly_rows(obs, prefix, order, station), block_hours).select(
        "unique_id",
        "ds",
        _hours_to_next().alias("_hours"),
        *[F.coalesce(F.last(c, ignorenulls=True).over(past), F.col("_before")[c]).alias(c) for c in MEASURES],
        F.col("y").isNull().alias("_unknown"),
        sum(F.col(c).isNull().cast("int") for c in WEATHER).alias("_missing"),
    )
    staged = filled.select("*", F.explode("_hours").alias("_k")).select(
        "unique_id",
        add_hours("ds", F.col("_k").cast("int")).alias("ds"),
        "y",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in WEATHER],
        (inserted | F.col("_unknown")).alias("y_imputed"),
        F.when(inserted, F.lit(len(WEATHER))).otherwise(F.col("_missing")).cast("int").alias("covariates_imputed"),
    )
    return staged.where(F.col("y").isNotNull()).select(
        "unique_id",
        "ds",
        F.col("y").cast("float").alias("y"),
        *[F.col(c).cast("float").alias(c) for c in WEATHER],
        *_calendar_as_float(),
        "y_imputed",
        "covariates_imputed",
    )


def imputation_share(
    obs: DataFrame,
    prefix: str = "ST_",
    order: str | Column = "ingest_order",
    station: str = "STN",
) -> DataFrame:
    """Per series and calendar month of the panel: hours, and how many were imputed.

    An hour's temperature is imputed when the hour has no kept reading with a
    known temperature (inserted hours included); covariate gaps count the
    weather values that were filled.  Only series with a known temperature, as
    in the panel, take part.  Computed from the hourly grid, before any filling.
    """
    grid = hourly_grid(kept_hourly_rows(obs, prefix, order, station))
    gaps = sum(F.col(c).isNull().cast("long") for c in WEATHER)
    month = F.trunc(F.col("ds").cast("date"), "month")
    agg = grid.groupBy("unique_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("y").isNull()).alias("imputed_y_hours"),
        F.sum(gaps).alias("covariate_gaps"),
    )
    known = grid.where(F.col("y").isNotNull()).select("unique_id").distinct()
    return agg.join(known, "unique_id", "left_semi").select(
        "unique_id",
        "month",
        "hours",
        "imputed_y_hours",
        (F.col("imputed_y_hours") / F.col("hours")).alias("imputed_y_share"),
        F.col("covariate_gaps").cast("long").alias("covariate_gaps"),
    )


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel partitioned by series, replacing only the series written.

    Rows are sorted by unique_id and ds within each series file.  Dynamic
    partition overwrite leaves the other series' folders untouched.  A panel
    built by ``station_panel`` is already partitioned by series and time block,
    so each block lands in one file without another shuffle.
    """
    (
        panel.sortWithinPartitions("unique_id", "ds")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("unique_id")
        .parquet(path)
    )


def validate_panel(panel: DataFrame) -> DataFrame:
    """Return ``panel`` if it has the columns every model needs; fail naming those it lacks."""
    missing = [c for c in ("unique_id", "ds", "y") if c not in panel.columns]
    if missing:
        raise ValueError(f"not a panel, columns missing: {', '.join(missing)}")
    return panel


def read_panel(spark, path: str, series: str | None = None) -> DataFrame:
    """Read a stored panel back in panel column order, or one series of it, which must be there.

    A series' rows lie in a folder of their own, so no other is read.
    """
    # Folder names that look like numbers come back as numbers.
    stored = validate_panel(spark.read.parquet(path)).withColumn("unique_id", F.col("unique_id").cast("string"))
    if series is not None:
        stored = stored.where(F.col("unique_id") == series)
        if stored.isEmpty():
            raise ValueError(f"no series {series} in {path}")
    return stored.select(*PANEL_COLUMNS)


__all__ = [
    "causal_panel",
    "fill_and_interpolate",
    "hourly_grid",
    "in_blocks",
    "imputation_share",
    "kept_hourly_rows",
    "read_panel",
    "station_panel",
    "validate_panel",
    "write_panel",
]
