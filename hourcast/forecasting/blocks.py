"""The panel cut into blocks of time, from which forecasters compute their own inputs.

A block holds the hours of one series that its windows touch: those whose last known hour
lies in the block, with the history before and the targets after it.  Neighbouring blocks
overlap by a window, so each is complete by itself and however long a series is, no task
holds more than a block of it.  Only the panel's own values are shuffled and stored; windows,
features and targets are views of a block's arrays, made anew in each pass.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.config import WEATHER, ForecastSpec
from hourcast.functions.timecols import epoch_hours
from hourcast.operators.common import attach_scalars, spread
from hourcast.operators.splits import series_bounds

BLOCK_HOURS = 2048


def split_periods(panel: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Per series the hours, counted from 1970, at which it starts and ends and its periods end.

    A window trains if all its targets lie in the first period.  It belongs to a later period if
    that holds its targets and its last known hour, or that hour ends the period before.
    """
    bounds = series_bounds(panel, spec)
    hour = lambda index: epoch_hours("origin") + F.col(index)
    return bounds.select(
        "unique_id",
        epoch_hours("first_ds").alias("first_hour"),
        epoch_hours("last_ds").alias("last_hour"),
        hour("val_cut").alias("train_end"),
        hour("test_cut").alias("validation_end"),
        hour("max_idx").alias("test_end"),
    )


def periods_before(periods: DataFrame, end: Column, spec: ForecastSpec) -> DataFrame:
    """Periods that use no hour after ``end``: the last ``n_windows`` horizons validate, earlier ones train.

    A series too short for that still trains on its first window, if ``end`` leaves it one.
    """
    shortest = F.col("first_hour") + spec.encoder_hours + spec.horizon - 1
    train_end = F.least(F.greatest(end - spec.horizon * spec.n_windows, shortest), end)
    return periods.select("unique_id", "first_hour", "last_hour", train_end.alias("train_end"), end.alias("validation_end"), end.alias("test_end"))


@dataclass(frozen=True)
class Scaling:
    """What standardises a model's inputs, besides each series' own centre and scale.

    ``center`` and ``scale`` are the medians over all series, for one that the model never saw.
    """

    center: float
    scale: float
    center_mean: float
    center_sd: float
    scale_mean: float
    scale_sd: float
    weather_mean: tuple[float, ...]
    weather_sd: tuple[float, ...]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> Scaling:
        return Scaling(**{k: tuple(v) if isinstance(v, list) else v for k, v in json.loads(text).items()})


def _unit(sd: Column) -> Column:
    return F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)


def training_scaling(panel: DataFrame, periods: DataFrame) -> tuple[DataFrame, Scaling]:
    """``unique_id``, ``center`` and ``scale`` of every series with training hours, and the shared statistics.

    All come from one pass over the training hours.
    """
    train = panel.join(periods.select("unique_id", "train_end"), "unique_id").where(epoch_hours("ds") <= F.col("train_end"))
    y = F.col("y").cast("double")
    of_weather = [f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in WEATHER for name, f in (("mean", F.avg), ("var", F.var_pop))]
    stats = train.groupBy("unique_id").agg(F.count("*").alias("n"), F.avg(y).alias("center"), _unit(F.stddev_samp(y)).alias("scale"), *of_weather).checkpoint()
    # Means of the series' means, then the spread within and between series.
    means = stats.agg(*((F.sum(F.col("n") * F.col(f"mean_{c}")) / F.sum("n")).alias(f"all_{c}") for c in WEATHER))
    within = [F.col("n") * (F.col(f"var_{c}") + F.pow(F.col(f"mean_{c}") - F.col(f"all_{c}"), 2)) for c in WEATHER]
    row = attach_scalars(stats, means).agg(
        F.percentile("center", 0.5), F.percentile("scale", 0.5), F.avg("center"), F.stddev_pop("center"), F.avg("scale"), F.stddev_pop("scale"),
        *(F.max(f"all_{c}") for c in WEATHER), *(_unit(F.sqrt(F.sum(w) / F.sum("n"))) for w in within),
    ).first()
    if row[0] is None:
        raise ValueError("no training hours to scale with")
    n = len(WEATHER)
    return stats.select("unique_id", "center", "scale"), Scaling(*row[:6], tuple(row[6 : 6 + n]), tuple(row[6 + n :]))


def series_blocks(panel: DataFrame, encoder_hours: int, horizon: int) -> DataFrame:
    """One row per series and block: ``start`` (hour of the first value) and an array for ``y`` and each weather column.

    ``block`` numbers the blocks from 1970; a window belongs to the block of its last known hour.
    """
    values = ["y", *WEATHER]
    hours = panel.select("unique_id", epoch_hours("ds").alias("hour"), *(F.col(c).cast("float").alias(c) for c in values))
    touched = F.sequence(F.floor((F.col("hour") - horizon) / BLOCK_HOURS), F.floor((F.col("hour") + encoder_hours - 1) / BLOCK_HOURS))
    placed = hours.select("unique_id", F.explode(touched).alias("block"), F.struct("hour", *values).alias("row"))
    gathered = spread(placed, "unique_id", "block").groupBy("unique_id", "block").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return gathered.select("unique_id", "block", F.col("rows")[0]["hour"].alias("start"), *(F.col(f"rows.{c}").alias(c) for c in values))
