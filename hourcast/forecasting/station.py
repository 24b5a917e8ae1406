"""Models of one series each, fitted side by side on the executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import WEATHER, ForecastSpec
from hourcast.forecasting.blocks import Scaling, split_periods
from hourcast.forecasting.features import ModelSpec, Series
from hourcast.forecasting.linear import Course, Forecaster, Sums, pass_over
from hourcast.forecasting.pooled import MODEL_SCHEMA, model_row
from hourcast.functions.timecols import epoch_hours
from hourcast.operators.common import spread

RUN_COLUMNS = "unique_id string, center double, scale double, status string, n bigint, test_mae double, test_rmse double, val_loss double"


def own_scaling(hours: pd.DataFrame, train_end: int) -> Scaling:
    """Scaling by the series' own training hours; nothing is known of other series."""
    train = hours[hours["hour"] <= train_end]
    center, scale = float(train["y"].mean()), float(train["y"].std()) or 1.0
    spread = train[WEATHER].std(ddof=0)
    return Scaling(center, scale, center, 0.0, scale, 0.0, tuple(map(float, train[WEATHER].mean())), tuple(float(s) or 1.0 for s in spread))


def fit_one(series: Series, periods: tuple[int, int, int], spec: ModelSpec, scaling: Scaling, epochs: int, patience: int) -> tuple[Forecaster, np.ndarray]:
    """Fit a model on one series, whose training, validation and test period end at ``periods``; and its test errors."""
    train_end, validation_end, test_end = periods
    course = Course(spec, epochs, patience)
    while not course.done:
        ends = ((series.start, train_end - spec.horizon), (train_end, validation_end - spec.horizon))
        heads = [Sums.of(flat) for flat in pass_over(series, ends, spec, scaling, course.weights, spec.encoder_hours, course.final)]
        course.take([(h.solve(), h.errors, h.totals) for h in heads])
    model = course.result(scaling)
    at = series.windows(validation_end, test_end - spec.horizon, spec.encoder_hours)
    return model, (series.targets(at, spec.horizon) - model.forecast(series, at)).ravel()


def fit_each_series(panel: DataFrame, specs: Sequence[ModelSpec], spec: ForecastSpec, epochs: int = 5, patience: int = 3) -> DataFrame:
    """Fit and test every model on every series by itself: a row per series and model, with the model's stored form.

    A task holds one series at a time, so memory depends on its time span alone.  A fit that
    fails numerically gets the status 'FAILED' and leaves the others alone.
    """
    periods = split_periods(panel, spec).drop("last_hour")
    # Dealt before the join: partitions that Spark makes for the join itself are merged by their bytes.
    hours = spread(panel.select("unique_id", epoch_hours("ds").alias("hour"), "y", *WEATHER), "unique_id").join(periods, "unique_id")
    columns = [c.split()[0] for c in f"{RUN_COLUMNS}, {MODEL_SCHEMA}".split(", ")]

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        name, ends = rows["unique_id"].iloc[0], tuple(int(rows[c].iloc[0]) for c in ("train_end", "validation_end", "test_end"))
        scaling = own_scaling(rows.astype({c: float for c in ("y", *WEATHER)}), ends[0])
        series = Series(int(rows["hour"].iloc[0]), rows["y"].to_numpy(float), rows[WEATHER].to_numpy(float), scaling.center, scaling.scale)
        found = []
        for model_spec in specs:
            try:
                model, errors = fit_one(series, ends, model_spec, scaling, epochs, patience)
            except np.linalg.LinAlgError:
                found.append((name, None, None, "FAILED", *[None] * 5, model_spec.name, *[None] * 5))
                continue
            scores = (len(errors), float(np.abs(errors).mean()), float(np.sqrt((errors**2).mean())), model.epochs[-1]["val_loss"])
            found.append((name, scaling.center, scaling.scale, "FINISHED", *scores, *model_row(model)))
        return pd.DataFrame(found, columns=columns)

    return hours.groupBy("unique_id").applyInPandas(train, f"{RUN_COLUMNS}, {MODEL_SCHEMA}")
