"""Fitting, forecasting and storing forecasters over all series at once."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import WEATHER, ForecastSpec
from hourcast.forecasting.blocks import BLOCK_HOURS, Scaling, series_blocks, training_scaling
from hourcast.forecasting.features import ModelSpec, Series
from hourcast.forecasting.linear import Course, Forecaster, Sums, pass_over
from hourcast.operators.common import spread


@dataclass
class TrainingSet:
    """Stored blocks of a panel, with each series' periods and scaling, and what the series share."""

    blocks: DataFrame
    series: DataFrame  # unique_id, center, scale
    scaling: Scaling
    spec: ForecastSpec


def scaled(rows: DataFrame, series: DataFrame, scaling: Scaling) -> DataFrame:
    """Rows with their series' centre and scale; a series without its own gets those of an unseen one."""
    known = rows.drop("center", "scale").join(series, "unique_id", "left")
    return known.withColumns({"center": F.coalesce("center", F.lit(scaling.center)), "scale": F.coalesce("scale", F.lit(scaling.scale))})


def with_periods(blocks: DataFrame, periods: DataFrame) -> DataFrame:
    """Blocks with the columns of ``periods``, stored once for all passes that read them.

    A checkpoint keeps the blocks dealt evenly over many tasks.  Read from files, they would be
    packed by their bytes into hardly more tasks than cores, and each pass would wait for the last one.
    Only the periods, a row per series, are held for the join; the blocks needn't be sorted for it.
    """
    return spread(blocks.join(periods.hint("shuffle_hash"), "unique_id"), "unique_id", "block").checkpoint()


def stored_blocks(panel: DataFrame, periods: DataFrame, encoder_hours: int, horizon: int) -> DataFrame:
    """The panel's blocks with the columns of ``periods``, stored."""
    return with_periods(series_blocks(panel, encoder_hours, horizon), periods)


def training_set(panel: DataFrame, periods: DataFrame, spec: ForecastSpec) -> TrainingSet:
    """The panel's blocks, scaled by the training hours of ``periods``."""
    series, scaling = training_scaling(panel, periods)
    known = scaled(periods, series, scaling)
    return TrainingSet(stored_blocks(panel, known, spec.encoder_hours, spec.horizon), series, scaling, spec)


def each_series(batch: pa.RecordBatch) -> Iterator[tuple[dict, Series]]:
    """The rows of a batch of scaled blocks, as their plain columns and their arrays."""
    arrays = ["y", *WEATHER]
    plain = batch.select([n for n in batch.schema.names if n not in arrays]).to_pylist()
    for i, row in enumerate(plain):
        y, *weather = (batch.column(c)[i].values.to_numpy(zero_copy_only=False).astype(float) for c in arrays)
        yield row, Series(row["start"], y, np.column_stack(weather), row["center"], row["scale"])


def within_block(row: dict, first: int, last: int) -> tuple[int, int]:
    """The hours from ``first`` to ``last`` that belong to the block and not to its neighbours."""
    start = row["block"] * BLOCK_HOURS
    return max(first, start), min(last, start + BLOCK_HOURS - 1)


def fit(training: TrainingSet, specs: Sequence[ModelSpec], epochs: int = 5, patience: int = 3) -> list[Forecaster]:
    """Fit all models together: each pass over the blocks serves every model that isn't done.

    Tasks add up their windows' equations; these are summed and solved per model and step, on
    the executors.  Only weights and counts of errors reach the driver.
    """
    scaling, longest, horizon = training.scaling, training.spec.encoder_hours, training.spec.horizon
    courses = [Course(s, epochs, patience) for s in specs]

    def add_up(present: list[tuple[int, ModelSpec, np.ndarray | None, bool]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {}
            for batch in batches:
                for row, series in each_series(batch):
                    train = within_block(row, row["first_hour"], row["train_end"] - horizon)
                    validate = within_block(row, row["train_end"], row["validation_end"] - horizon)
                    if train[1] < train[0] and validate[1] < validate[0]:
                        continue
                    for number, spec, weights, final in present:
                        found = pass_over(series, (train, validate), spec, scaling, weights, longest, final)
                        total[number] = total[number] + found if number in total else found
            rows = [(number, k, head.tobytes()) for number, heads in total.items() for k, head in enumerate(heads)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["model", "step", "sums"])

        return run

    def solve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sums = Sums.of(sum(np.frombuffer(s) for s in rows["sums"]))
        return pd.DataFrame({"model": key[0], "step": key[1], "weights": [sums.solve()], "errors": [sums.errors], "totals": [sums.totals]})

    while going := [(i, c) for i, c in enumerate(courses) if not c.done]:
        partial = training.blocks.mapInArrow(add_up([(i, c.spec, c.weights, c.final) for i, c in going]), "model int, step int, sums binary")
        solved = partial.groupBy("model", "step").applyInPandas(solve, "model int, step int, weights array<double>, errors array<double>, totals array<double>")
        rows = sorted(solved.collect())
        for i, course in going:
            course.take([r[2:] for r in rows if r["model"] == i] or [(np.zeros(1), np.zeros(1), np.zeros(5))])
    return [c.result(scaling) for c in courses]


FORECAST_SCHEMA = (
    "model string, unique_id string, cutoff bigint, step int, ds timestamp_ntz, y double, yhat double, low double, high double, "
    "last_y double, hourly_change double"
)


def forecast(blocks: DataFrame, series: DataFrame | None, model: Forecaster, first: Column, last: Column, every: int = 1, level: float = 0.9) -> DataFrame:
    """Forecasts of the windows whose last known hour is ``last`` or a multiple of ``every`` hours before it, down to ``first``.

    One row per window and step.  ``cutoff`` counts hours from the series' start.  ``y`` is null
    for hours after the panel's end.  ``low`` to ``high`` is meant to hold a share ``level`` of
    outcomes.  ``last_y`` is the last known value, and ``hourly_change`` the mean absolute
    change from hour to hour within the history.  Blocks are scaled by ``series``, or as they
    were stored without it.
    """
    spec = model.spec
    e, horizon = spec.encoder_hours, spec.horizon
    below, above = model.interval(level)
    blocks = blocks if series is None else scaled(blocks, series, model.scaling)
    wanted = blocks.withColumns({"_first": first.cast("long"), "_last": last.cast("long")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FORECAST_SCHEMA.split(", ")]
        for batch in batches:
            for row, series in each_series(batch):
                if row["_last"] is None:
                    continue
                at = series.windows(*within_block(row, row["_first"], row["_last"]), e)
                at = at[(row["_last"] - series.start - at) % every == 0]
                if not len(at):
                    continue
                n, steps = len(at), np.arange(1, horizon + 1)
                yhat = model.forecast(series, at)
                changes = np.append(0, np.cumsum(np.abs(np.diff(series.y))))
                hours = (series.start + at)[:, None] + steps
                y = series.targets(at, horizon).ravel()
                each = lambda values: np.repeat(values, horizon)
                yield pa.RecordBatch.from_arrays([
                    pa.array([spec.name] * (n * horizon)),
                    pa.array([row["unique_id"]] * (n * horizon)),
                    pa.array(each(series.start + at - row["first_hour"])),
                    pa.array(np.tile(steps, n), pa.int32()),
                    pa.array(hours.ravel().astype("datetime64[h]").astype("datetime64[us]")),
                    pa.array(y, mask=np.isnan(y)),
                    pa.array(yhat.ravel()),
                    pa.array((yhat + below * series.scale).ravel()),
                    pa.array((yhat + above * series.scale).ravel()),
                    pa.array(each(series.y[at])),
                    pa.array(each((changes[at] - changes[at - e + 1]) / max(1, e - 1))),
                ], names)

    return wanted.mapInArrow(run, FORECAST_SCHEMA)


MODEL_SCHEMA = "run_id string, model string, epoch int, spec string, scaling string, weights array<array<double>>, errors array<array<double>>"


def model_row(model: Forecaster) -> tuple:
    """A model as a row of the model table."""
    as_lists = lambda table: [[float(v) for v in row] for row in table]
    return (model.run_id, model.spec.name, int(model.epoch), json.dumps(asdict(model.spec)), model.scaling.to_json(), as_lists(model.weights), as_lists(model.errors))


def save_models(spark: SparkSession, models: Sequence[Forecaster], series: DataFrame, path: str) -> None:
    """Append models to the table ``models`` below ``path``, and each one's centre and scale per series to ``series``."""
    ids = F.explode(F.array(*(F.lit(m.run_id) for m in models))).alias("run_id")
    series.select(ids, "unique_id", "center", "scale").write.mode("append").parquet(f"{path}/series")
    spark.createDataFrame([model_row(m) for m in models], MODEL_SCHEMA).write.mode("append").parquet(f"{path}/models")


def load_model(spark: SparkSession, path: str, run_id: str) -> tuple[Forecaster, DataFrame]:
    """A stored model and the centre and scale of each series that it was fitted on."""
    row = spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/models").where(F.col("run_id") == run_id).first()
    if row is None:
        raise ValueError(f"no stored model for run {run_id}")
    spec = json.loads(row["spec"])
    model = Forecaster(ModelSpec(**spec | {"groups": tuple(spec["groups"])}), Scaling.from_json(row["scaling"]), np.array(row["weights"]), np.array(row["errors"]), row["epoch"], run_id=run_id)
    series = spark.read.parquet(f"{path}/series").where(F.col("run_id") == run_id).drop("run_id")
    return model, series
