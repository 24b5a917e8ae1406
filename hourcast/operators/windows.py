"""History-and-target windows, backtest folds and the last-value baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import DEFAULT_SPEC, ForecastSpec
from hourcast.functions.numeric import known
from hourcast.functions.timecols import add_hours, epoch_hours
from hourcast.operators.common import spread
from hourcast.operators.dedupe import keep_first_delivery
from hourcast.operators.splits import series_bounds, window_split

BLOCK_HOURS = 2048  # hours whose windows are made from one row of arrays
SPLITS = ("train", "validation", "test")


def window_rows(
    panel: DataFrame,
    spec: ForecastSpec = DEFAULT_SPEC,
    covariates: Sequence[str] = (),
    future_covariates: Sequence[str] | None = None,
) -> DataFrame:
    """Every full window in a split, one row per (unique_id, cutoff), with ``cutoff_ds``.

    ``y_hist`` holds y at cutoff-E+1..cutoff and ``y_future`` y at cutoff+1..cutoff+H.
    Each listed covariate gets ``<c>_hist`` and ``<c>_future``; ``future_covariates``
    (default: the same list) limits which ones get future arrays.  The gap-free panel is
    stored in blocks of time, each with the hours before and after that its windows
    reach, and every array is a slice of its block's.  So no task holds a whole series.
    """
    e, h = spec.encoder_hours, spec.horizon
    fut_cols = list(covariates) if future_covariates is None else list(future_covariates)
    values = list(dict.fromkeys(["y", *covariates, *fut_cols]))
    hours = panel.select("unique_id", epoch_hours("ds").alias("_hour"), *(F.col(c).cast("double").alias(f"_{c}") for c in values))
    touched = F.sequence(F.floor((F.col("_hour") - h) / BLOCK_HOURS), F.floor((F.col("_hour") + e - 1) / BLOCK_HOURS))
    placed = hours.select("unique_id", F.explode(touched).alias("_block"), F.struct("_hour", *(f"_{c}" for c in values)).alias("_row"))
    gathered = spread(placed, "unique_id", "_block").groupBy("unique_id", "_block").agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    arrays = gathered.select("unique_id", "_block", F.col("_rows")[0]["_hour"].alias("_start"), *(F.col(f"_rows._{c}").alias(f"_{c}") for c in values))
    bounds = series_bounds(panel, spec).withColumn("_origin", epoch_hours("origin"))
    blocks = spread(arrays.join(bounds, "unique_id"), "unique_id", "_block").checkpoint()

    first = F.greatest(F.col("_start") + e - 1, F.col("_block") * BLOCK_HOURS)
    last = F.least(F.col("_start") + F.size("_y") - 1 - h, F.col("_block") * BLOCK_HOURS + BLOCK_HOURS - 1)
    cutoff = F.col("_at") - F.col("_origin")
    windows = blocks.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("_at"))
    split = window_split(cutoff, blocks, spec)
    place = (F.col("_at") - F.col("_start") + 2).cast("int")  # of the first target hour, counted from 1
    history = lambda c: F.slice(f"_{c}", place - e, F.lit(e))
    future = lambda c: F.slice(f"_{c}", place, F.lit(h))
    return windows.where(split.isNotNull()).select(
        "unique_id",
        cutoff.alias("cutoff"),
        add_hours("origin", cutoff.cast("int")).alias("cutoff_ds"),
        split.alias("split"),
        history("y").alias("y_hist"),
        future("y").alias("y_future"),
        *(history(c).alias(f"{c}_hist") for c in covariates),
        *(future(c).alias(f"{c}_future") for c in fut_cols),
    )


def window_dataset(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC, covariates: Sequence[str] = ()) -> DataFrame:
    """Window table ready for model fitting: unique_id, cutoff, split, y_hist, y_future[, covariate arrays]."""
    rows = window_rows(panel, spec, covariates)
    extra = [f"{c}_{part}" for c in covariates for part in ("hist", "future")]
    return rows.select("unique_id", "cutoff", "split", "y_hist", "y_future", *extra)


def write_windows(windows: DataFrame, path: str) -> None:
    """Write the window table partitioned by split.

    Each split is written by itself: to write all at once, every task would first sort its
    windows by split, which are many times the size of the panel.
    """
    for split in SPLITS:
        windows.where(F.col("split") == split).drop("split").write.mode("overwrite").parquet(f"{path}/split={split}")


def flatten_windows(windows: DataFrame, horizon: int = DEFAULT_SPEC.horizon) -> DataFrame:
    """One row per (unique_id, cutoff, step) from rows of ``window_rows``: split, target ds, y."""
    exploded = windows.select(
        "unique_id", "cutoff", "split", "cutoff_ds", F.posexplode("y_future").alias("_pos", "y")
    )
    step = (F.col("_pos") + 1).cast("int")
    return exploded.select(
        "unique_id",
        "cutoff",
        step.alias("step"),
        "split",
        add_hours("cutoff_ds", step).alias("ds"),
        "y",
    )


def backtest_folds(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """N non-overlapping forecast origins per series ending at its last hour, with target hours.

    Fold k has cutoff M_s - k*H with M_s the series' largest index and is kept
    only when that hour is in the series' panel.  Generated from one row of
    bounds per series.
    """
    return folds_from_bounds(series_bounds(panel, spec), spec)


def folds_from_bounds(b: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Backtest fold rows generated from one row of bounds per series."""
    h, n = spec.horizon, spec.n_windows
    folds = b.select(
        "unique_id", "first_idx", "last_idx", "last_ds", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("fold")
    )
    folds = folds.select(
        "unique_id",
        F.col("fold").cast("int").alias("fold"),
        (F.col("last_idx") - F.col("fold") * h).alias("cutoff"),
        add_hours("last_ds", -F.col("fold") * h).alias("cutoff_ds"),
        "first_idx",
    ).where(F.col("cutoff") >= F.col("first_idx"))
    steps = folds.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    return steps.select(
        "unique_id",
        "fold",
        F.col("step").cast("int").alias("step"),
        "cutoff",
        "cutoff_ds",
        add_hours("cutoff_ds", F.col("step")).alias("target_ds"),
    )


def recent_panel_rows(panel: DataFrame, bounds: DataFrame, hours: int) -> DataFrame:
    """Panel rows in the last ``hours`` hours (plus the origin hour) of each series."""
    j = panel.join(bounds.select("unique_id", F.col("last_ds").alias("_last_ds")), "unique_id")
    return j.where(F.col("ds") >= add_hours("_last_ds", -hours)).drop("_last_ds")


def naive_backtest(panel: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Last-value forecast scored over the backtest folds: n, MAE and RMSE per series.

    One aggregate of the panel gives the series bounds; the folds come from
    them, and only the last N*H+1 hours of each series take part in the joins.
    """
    bounds = series_bounds(panel, spec)
    folds = folds_from_bounds(bounds, spec)
    recent = recent_panel_rows(panel, bounds, spec.horizon * spec.n_windows).select(
        "unique_id", "ds", F.col("y").cast("double").alias("y")
    )
    target = recent.select("unique_id", F.col("ds").alias("target_ds"), "y")
    origin = recent.select("unique_id", F.col("ds").alias("cutoff_ds"), F.col("y").alias("yhat"))
    pairs = folds.join(target, ["unique_id", "target_ds"]).join(origin, ["unique_id", "cutoff_ds"])
    e = F.col("y") - F.col("yhat")
    scored = pairs.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    return scored.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def last_value_forecast(obs: DataFrame, horizon: int = DEFAULT_SPEC.horizon) -> DataFrame:
    """Repeat each station's last known temperature for the H hours after its last reading.

    After keeping the first delivery per (STN, ds), ``last_ds`` is the largest ds
    (off-grid included) and the value is y at the largest ds with a known y, else 0.
    """
    kept = keep_first_delivery(obs.select("STN", "ds", "ingest_order", "y"))
    per_station = kept.groupBy("STN").agg(
        F.max("ds").alias("last_ds"),
        F.max_by(F.col("y"), F.when(known("y"), F.col("ds"))).alias("_last_y"),
    )
    steps = per_station.select(
        "STN", "last_ds", F.coalesce("_last_y", F.lit(0.0)).alias("yhat"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    return steps.select(
        "STN", F.col("step").cast("int").alias("step"), add_hours("last_ds", F.col("step")).alias("ds"), "yhat"
    )


__all__ = [
    "backtest_folds",
    "folds_from_bounds",
    "flatten_windows",
    "last_value_forecast",
    "naive_backtest",
    "recent_panel_rows",
    "window_dataset",
    "window_rows",
    "write_windows",
]
