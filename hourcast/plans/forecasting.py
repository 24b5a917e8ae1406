"""Forecasting jobs: fit, forecast, score, store and backtest over every station at once.

Models are pooled: one fit serves all stations.  Each station is validated and tested on its
own last hours, whenever it reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import ForecastSpec, new_run_dir
from hourcast.forecasting import pooled
from hourcast.forecasting.blocks import periods_before, split_periods
from hourcast.forecasting.features import ModelSpec
from hourcast.forecasting.linear import MODELS, Forecaster, get_spec
from hourcast.functions.timecols import add_hours
from hourcast.operators.epochs import LOSS_COLUMNS
from hourcast.plans.preparation import built_panel
from hourcast.sources.tables import read_table

MODEL_SPEC = ForecastSpec(per_key=True)
RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, status string, start_time timestamp, end_time timestamp, "
    "params map<string,string>, metrics map<string,double>"
)
EPOCHS = 5
PATIENCE = 3


def training_set(spark: SparkSession, data_dir: str, spec: ForecastSpec = MODEL_SPEC) -> pooled.TrainingSet:
    """Blocks of the folder's panel with each station's training, validation and test period."""
    panel = built_panel(spark, data_dir)
    return pooled.training_set(panel, split_periods(panel, spec), spec)


def test_forecasts(training: pooled.TrainingSet, models: Sequence[Forecaster]) -> DataFrame:
    """Forecasts of every test window by each model, with what ``test_scores`` needs."""
    last = F.col("test_end") - training.spec.horizon
    found = [pooled.forecast(training.blocks, None, m, F.col("validation_end"), last) for m in models]
    return reduce(DataFrame.unionByName, found)


def error_metrics(forecasts: DataFrame, *by: str) -> DataFrame:
    """MAE, RMSE and MASE of forecasts, and the same for repeating the last known value.

    MASE measures errors in mean hourly changes of the window's history; windows whose history
    doesn't change are left out of it.
    """
    aggregates = [F.count("*").alias("n")]
    for prefix, yhat in (("", "yhat"), ("naive_", "last_y")):
        error = F.col("y") - F.col(yhat)
        scaled = F.when(F.col("hourly_change") > 0, F.abs(error) / F.col("hourly_change"))
        aggregates += [F.avg(F.abs(error)).alias(f"{prefix}mae"), F.sqrt(F.avg(error * error)).alias(f"{prefix}rmse"), F.avg(scaled).alias(f"{prefix}mase")]
    return forecasts.where("y is not null").groupBy(*by).agg(*aggregates)


def _forecasts_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    training = training_set(spark, data_dir)
    found = test_forecasts(training, pooled.fit(training, [get_spec(name)], EPOCHS, PATIENCE))
    return found.select("model", "unique_id", "cutoff", "step", "ds", "y", "yhat")


def covariate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct 24-step forecasts of the test windows from history, known-future calendar inputs and statics."""
    return _forecasts_of(spark, data_dir, "covariate")


def basis_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-only forecasts from trend and seasonal projections of each history window."""
    return _forecasts_of(spark, data_dir, "basis")


def memory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-only forecasts from decaying memory summaries of each history window."""
    return _forecasts_of(spark, data_dir, "memory")


def patch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts from history patch means plus exogenous weather and calendar inputs."""
    return _forecasts_of(spark, data_dir, "patch")


def _log_rows(spark: SparkSession, model: Forecaster) -> DataFrame:
    rows = [(model.run_id, model.spec.name, e["epoch"], e["train_loss_epoch"], e["val_MAE"], e["val_RMSE"], e["val_loss"], e["epoch"] == model.epoch) for e in model.epochs]
    schema = "run_id string, model string, epoch int, train_loss_epoch double, val_MAE double, val_RMSE double, val_loss double, best boolean"
    return spark.createDataFrame(rows, schema)


def fit_forecaster(spark: SparkSession, data_dir: str, model: str = "covariate") -> DataFrame:
    """Train one forecaster with early stopping; the per-epoch log with the kept epoch marked."""
    return _log_rows(spark, *pooled.fit(training_set(spark, data_dir), [get_spec(model)], EPOCHS, PATIENCE))


def batch_predict(spark: SparkSession, data_dir: str, model: str = "patch", out_dir: str | None = None) -> DataFrame:
    """Fit and store a model, reload it and forecast the test windows by what was stored alone: inputs, scaling and weights."""
    out = out_dir or new_run_dir(spark, "batch_predict")
    training = training_set(spark, data_dir)
    fitted = pooled.fit(training, [get_spec(model)], EPOCHS, PATIENCE)
    pooled.save_models(spark, fitted, training.series, out)
    stored, series = pooled.load_model(spark, out, fitted[0].run_id)
    found = pooled.forecast(training.blocks, series, stored, F.col("validation_end"), F.col("test_end") - stored.spec.horizon)
    return found.select("model", "unique_id", "cutoff", "step", "ds", "y", "yhat")


def model_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every model with its scaling statistics, reload it and compare both models' test forecasts."""
    out = out_dir or new_run_dir(spark, "model_store")
    training = training_set(spark, data_dir)
    fitted = pooled.fit(training, list(MODELS.values()), EPOCHS, PATIENCE)
    pooled.save_models(spark, fitted, training.series, out)
    window = ["unique_id", "cutoff", "step"]
    checks = []
    for model in fitted:
        before = test_forecasts(training, [model]).select(*window, F.col("yhat").alias("fitted"))
        stored, series = pooled.load_model(spark, out, model.run_id)
        after = pooled.forecast(training.blocks, series, stored, F.col("validation_end"), F.col("test_end") - stored.spec.horizon).select(*window, F.col("yhat").alias("loaded"))
        difference = F.max(F.abs(F.col("fitted") - F.col("loaded"))).alias("max_abs_diff")
        checks.append(before.join(after, window, "full_outer").agg(F.lit(model.spec.name).alias("model"), F.lit(model.run_id).alias("run_id"), F.count("*").alias("n"), difference))
    return reduce(DataFrame.unionByName, checks)


def model_backtest(spark: SparkSession, data_dir: str, spec: ForecastSpec = MODEL_SPEC) -> DataFrame:
    """Fit every model once on what precedes each station's first fold, forecast all folds and score them.

    Fold k of a station starts k horizons before its last hour, as in the naive backtest.
    Training and validation windows and all scaling statistics end before the first fold.
    """
    panel = built_panel(spark, data_dir)
    before_folds = F.col("last_hour") - spec.horizon * spec.n_windows
    training = pooled.training_set(panel, periods_before(split_periods(panel, spec), before_folds, spec), spec)
    fitted = pooled.fit(training, list(MODELS.values()), EPOCHS, PATIENCE)
    last = F.col("last_hour") - spec.horizon
    folds = [pooled.forecast(training.blocks, None, m, before_folds, last, every=spec.horizon) for m in fitted]
    return error_metrics(reduce(DataFrame.unionByName, folds), "model").select("model", "n", "mae", "rmse")


def train_and_log(spark: SparkSession, training: pooled.TrainingSet, names: Sequence[str], experiment: str, out_dir: str) -> tuple[list[Forecaster], DataFrame]:
    """Fit and test models together, store them and log a run for each below ``out_dir``.

    Returns the models and their test scores: ``model``, ``series`` and ``n`` tested, ``mae`` and ``rmse``.
    """
    start = datetime.now(timezone.utc)
    fitted = pooled.fit(training, [get_spec(m) for m in names], EPOCHS, PATIENCE)
    by_series = error_metrics(test_forecasts(training, fitted), "model", "unique_id")
    squares = F.sum(F.col("n") * F.col("rmse") * F.col("rmse"))
    scores = by_series.groupBy("model").agg(
        F.count("*").alias("series"), F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mae")) / F.sum("n")).alias("mae"), F.sqrt(squares / F.sum("n")).alias("rmse")
    )
    scored = {r["model"]: r for r in scores.collect()}
    pooled.save_models(spark, fitted, training.series, out_dir)
    records = []
    for model in fitted:
        losses = [(F.col(c) if c in ("train_loss_epoch", "val_MAE", "val_RMSE", "val_loss") else F.lit(None).cast("double")).alias(c) for c in LOSS_COLUMNS]
        _log_rows(spark, model).select("run_id", "epoch", F.lit(None).cast("bigint").alias("step"), *losses).write.mode("append").parquet(f"{out_dir}/train_metrics")
        name, tested = model.spec.name, scored.get(model.spec.name)
        metrics = {"test_mae": tested and tested["mae"], "test_rmse": tested and tested["rmse"], "val_loss": model.epochs[-1]["val_loss"]}
        params = {
            "station_id": "all", "horizon_hours": str(model.spec.horizon), "encoder_hours": str(model.spec.encoder_hours), "n_windows": str(training.spec.n_windows),
            "epochs": str(EPOCHS), "batch_size": "0", "num_workers": "0", "model": name,
        }
        known = {k: float(v) for k, v in metrics.items() if v is not None}
        records.append((model.run_id, experiment, f"{name}_{model.run_id[:8]}", "FINISHED", start, datetime.now(timezone.utc), params, known))
    # Written last, so that every logged run has its model.
    spark.createDataFrame(records, RUN_SCHEMA).write.mode("append").parquet(f"{out_dir}/runs")
    return fitted, spark.createDataFrame(list(scored.values()), scores.schema)


def model_training_run(
    spark: SparkSession, data_dir: str, models: Sequence[str] | None = None, experiment: str = "hourly_forecasting_all", out_dir: str | None = None,
) -> DataFrame:
    """The train job: fit all models, forecast the test windows, score, log a run record and store each model.

    Models default to the roster's, in roster order; an unknown name is an error before any
    training starts.  Run records, training logs and models are appended to tables below ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "model_training_run")
    names = models or [r["model"] for r in read_table(spark, data_dir, "model_roster").orderBy("position").collect()]
    for name in names:
        get_spec(name)
    train_and_log(spark, training_set(spark, data_dir), names, experiment, out)
    return spark.read.parquet(f"{out}/runs")


def model_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MASE of every model per station, beside repeating the last value in the same windows."""
    training = training_set(spark, data_dir)
    return error_metrics(test_forecasts(training, pooled.fit(training, list(MODELS.values()), EPOCHS, PATIENCE)), "model", "unique_id")


def model_last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's forecast of each station's last day of the panel, beside what was measured: the rows of a plot."""
    training = training_set(spark, data_dir)
    fitted = pooled.fit(training, list(MODELS.values()), EPOCHS, PATIENCE)
    tested = training.blocks.where(F.col("test_end") - training.spec.horizon >= F.col("validation_end"))
    last = F.col("last_hour") - training.spec.horizon
    found = reduce(DataFrame.unionByName, [pooled.forecast(tested, None, m, last, last) for m in fitted])
    return found.select("model", "unique_id", "step", "ds", "y", "yhat")


def known_weather_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """What knowing the target hours' weather is worth: test error per station without and with it.

    Both fits of the covariate model share windows and inputs, but the second one is also given
    the weather measured at each target hour, which no real forecast has.
    """
    training = training_set(spark, data_dir)
    base = get_spec("covariate")
    specs = [ModelSpec("mae_calendar", base.groups, True), ModelSpec("mae_weather", base.groups, True, weather_future=True)]
    scores = error_metrics(test_forecasts(training, pooled.fit(training, specs, EPOCHS, PATIENCE)), "model", "unique_id")
    by_fit = [F.max(F.when(F.col("model") == s.name, F.col("mae"))).alias(s.name) for s in specs]
    return scores.groupBy("unique_id").agg(F.max("n").alias("n"), *by_fit)


def newest_models(spark: SparkSession, store_dir: str, names: Sequence[str]) -> list[tuple[Forecaster, DataFrame]]:
    """The newest stored model of each name, with its series' scaling; fails naming those that aren't stored."""
    finished = spark.read.parquet(f"{store_dir}/runs").where("status = 'FINISHED'")
    newest = finished.groupBy(F.col("params")["model"].alias("model")).agg(F.max_by("run_id", F.struct("start_time", "run_id")).alias("run_id"))
    runs = {r["model"]: r["run_id"] for r in newest.where(F.col("model").isin(*names)).collect()}
    if missing := [n for n in names if n not in runs]:
        raise ValueError(f"no stored model: {', '.join(missing)}")
    return [pooled.load_model(spark, store_dir, runs[n]) for n in names]


def next_day_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, level: float = 0.9, models: Sequence[str] = tuple(MODELS), out_dir: str | None = None,
) -> DataFrame:
    """The daily production run: each stored model's forecast of the 24 hours after every station's last reading.

    Models come from ``store_dir`` as ``model_training_run`` left them, with their scaling; one is
    trained and stored first only if no folder is given.  Only the last hours that a model reads
    are taken from the panel.  ``low`` to ``high`` is meant to hold a share ``level`` of outcomes,
    judged by each model's validation errors.
    """
    out = out_dir or new_run_dir(spark, "next_day_forecast")
    if store_dir is None:
        store_dir = f"{out}/store"
        model_training_run(spark, data_dir, models, out_dir=store_dir)
    stored = newest_models(spark, store_dir, models)
    encoder_hours, horizon = (max(getattr(m.spec, f) for m, _ in stored) for f in ("encoder_hours", "horizon"))
    panel = built_panel(spark, data_dir)
    periods = split_periods(panel, MODEL_SPEC).where(F.col("last_hour") - F.col("first_hour") + 1 >= encoder_hours)
    ends = panel.groupBy("unique_id").agg(F.max("ds").alias("issued_at"))
    recent = panel.join(ends, "unique_id").where(F.col("ds") > add_hours("issued_at", -encoder_hours)).select(panel.columns)
    blocks = pooled.stored_blocks(recent, periods, encoder_hours, horizon)
    for model, series in stored:
        last = F.col("last_hour")
        pooled.forecast(blocks, series, model, last, last, level=level).write.mode("append").parquet(f"{out}/forecasts")
    issued = add_hours("ds", -F.col("step")).alias("issued_at")
    return spark.read.parquet(f"{out}/forecasts").select("model", "unique_id", "step", issued, "ds", "yhat", "low", "high")
