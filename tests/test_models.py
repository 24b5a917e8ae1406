"""Forecasters on a made-up seasonal panel: inputs, fits, intervals, the store and what each forecast may depend on."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.config import CALENDAR, PANEL_COLUMNS, WEATHER, ForecastSpec
from hourcast.forecasting import blocks, features, linear, pooled, station
from hourcast.functions.calendar import calendar_columns
from hourcast.operators.panel import write_panel
from hourcast.plans import forecasting

SPEC = ForecastSpec(per_key=True)
START = datetime(2023, 1, 1)


def seasonal_panel(spark, hours=(2000, 2000, 1500, 800)):
    """Made up for the tests: a daily wave, weather that moves it, and noise."""
    rows = []
    for k, n in enumerate(hours):
        rng = np.random.default_rng(k)
        x, t = rng.normal(size=n), np.arange(n)
        y = 5.0 * k + 0.001 * t + 4.0 * np.sin(2 * np.pi * t / 24) + 0.5 * x + rng.normal(scale=0.5, size=n)
        rows += [(f"ST_{k}", START + timedelta(hours=i), float(y[i]), float(x[i])) for i in range(n)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["unique_id", "ds", "y", "x"]), "unique_id string, ds timestamp_ntz, y double, x double")
    cal = calendar_columns("ds")
    weather = [F.col("x").cast("float").alias("FH")] + [F.lit(1.0).cast("float").alias(c) for c in WEATHER[1:]]
    calendar = [cal[c].cast("float").alias(c) for c in CALENDAR]
    return df.select("unique_id", "ds", F.col("y").cast("float").alias("y"), *weather, *calendar).select(*PANEL_COLUMNS)


@pytest.fixture(scope="module")
def panel(spark):
    return seasonal_panel(spark).checkpoint()


@pytest.fixture(scope="module")
def trained(panel):
    found = pooled.training_set(panel, blocks.split_periods(panel, SPEC), SPEC)
    return found, pooled.fit(found, list(linear.MODELS.values()), epochs=3)


def test_models_beat_the_last_value(trained):
    found, fitted = trained
    scores = forecasting.error_metrics(forecasting.test_forecasts(found, fitted), "model").collect()
    assert len(scores) == 4 and {r["n"] for r in scores} == {4 * (168 - 24 + 1) * 24}
    assert all(r["mae"] < r["naive_mae"] and r["mae"] <= r["rmse"] for r in scores)


def test_inputs_of_a_window():
    """Each feature group against its definition, for a window in the middle of a series."""
    rng = np.random.default_rng(0)
    y, weather = rng.normal(10, 3, 400), rng.normal(size=(400, len(WEATHER)))
    scaling = blocks.Scaling(0, 1, 8.0, 2.0, 3.0, 0.5, tuple([0.5] * 7), tuple([2.0] * 7))
    spec = features.ModelSpec("all", ("recent", "patches", "memory", "basis", "exog", "statics"), True, weather_future=True)
    start = (datetime(2023, 3, 5, 7) - datetime(1970, 1, 1)) // timedelta(hours=1)
    design = features.Design(features.Series(start, y, weather, 10.0, 3.0), np.array([200, 250]), spec, scaling)
    z, w = (y - 10) / 3, (weather - 0.5) / 2
    history = z[250 - 167 : 251]
    groups = {k: v[1] for k, v in design.groups.items()}
    assert np.allclose(groups["recent"], z[227:251]) and np.allclose(groups["statics"], [1.0, 0.0])
    assert np.allclose(groups["patches"], [z[251 - 24 * (k + 1) : 251 - 24 * k].mean() for k in range(7)])
    assert np.allclose(groups["exog"], w[227:251].mean(axis=0))
    decayed = history[0]
    for v in history[1:]:
        decayed = 0.9 * decayed + 0.1 * v
    assert groups["memory"][2] == pytest.approx(decayed, abs=1e-6) and groups["memory"][-1] == history[-1]
    assert groups["basis"][0] == pytest.approx(history.mean())
    target = datetime(2023, 3, 5, 7) + timedelta(hours=250 + 5)
    turns = [target.hour / 24, target.weekday() / 7, target.month / 12]
    known = [f(2 * np.pi * t) for t in turns for f in (np.sin, np.cos)]
    assert np.allclose(design.step(5)[1][-14:], [*known, *w[255], 1.0])


def test_blocks_of_any_length_give_the_same_forecasts(panel, trained, monkeypatch):
    long_blocks = forecasting.test_forecasts(trained[0], trained[1][:1]).toPandas()
    for module in (blocks, pooled):
        monkeypatch.setattr(module, "BLOCK_HOURS", 100)
    found = pooled.training_set(panel, blocks.split_periods(panel, SPEC), SPEC)
    assert found.blocks.agg(F.max(F.size("y"))).first()[0] == 100 + 167 + 24
    short_blocks = forecasting.test_forecasts(found, pooled.fit(found, [linear.MODELS["covariate"]], epochs=3)).toPandas()
    key = ["unique_id", "cutoff", "step"]
    both = long_blocks.merge(short_blocks, on=key)
    assert len(both) == len(long_blocks) == len(short_blocks)
    assert np.allclose(both.yhat_x, both.yhat_y, atol=1e-6) and (both.y_x == both.y_y).all()


def test_first_weights_are_those_of_least_squares(monkeypatch):
    monkeypatch.setattr(linear, "RIDGE", 1e-10)
    rng = np.random.default_rng(5)
    series = features.Series(0, rng.normal(size=900).cumsum(), np.zeros((900, 7)), 0.0, 1.0)
    scaling = blocks.Scaling(0, 1, 0, 1, 1, 1, (0.0,) * 7, (1.0,) * 7)
    spec = linear.MODELS["memory"]
    flat = linear.pass_over(series, ((0, 700), (725, 800)), spec, scaling, None, 168)
    at = np.arange(167, 701)
    design, y = features.Design(series, at, spec, scaling), series.targets(at, 24)
    for k in (0, 23):
        x = design.step(k + 1)
        best = np.linalg.lstsq(x, y[:, k], rcond=None)[1][0]
        assert np.sum((y[:, k] - x @ linear.Sums.of(flat[k]).solve()) ** 2) <= best * (1 + 1e-6)


def test_a_pass_weighs_every_step_by_its_own_errors():
    """Sums over all steps at once equal each step's own; the last pass leaves the equations out."""
    rng = np.random.default_rng(6)
    series = features.Series(400_000, rng.normal(size=900).cumsum(), rng.normal(size=(900, 7)), 1.0, 2.0)
    scaling = blocks.Scaling(1, 2, 0, 1, 1, 1, (0.0,) * 7, (1.0,) * 7)
    spec = features.ModelSpec("all", ("recent", "exog", "statics"), True, weather_future=True)
    periods = ((400_000, 400_700), (400_725, 400_800))
    weights = rng.normal(size=(24, 47)) / 10
    flat = linear.pass_over(series, periods, spec, scaling, weights, 168)
    at = np.arange(167, 701)
    design, y = features.Design(series, at, spec, scaling), (series.targets(at, 24) - 1) / 2
    for k in (0, 11, 23):
        x, sums = design.step(k + 1), linear.Sums.of(flat[k])
        miss = np.abs(y[:, k] - x @ weights[k])
        weighed = x / np.maximum(miss, linear.LEAST_ERROR)[:, None]
        assert np.allclose(sums.products, weighed.T @ x) and np.allclose(sums.moments, weighed.T @ y[:, k])
        assert np.allclose(sums.totals[:2], [2 * miss.sum(), len(at)]) and sums.totals[4] == sums.errors.sum() == 76
    last = linear.pass_over(series, periods, spec, scaling, weights, 168, final=True)
    scores = len(linear.ERROR_EDGES) + 6
    assert np.allclose(last[:, -scores:], flat[:, -scores:]) and not last[:, :-scores].any()


def test_unknown_model_is_an_error(spark):
    with pytest.raises(ValueError, match="unknown model"):
        linear.get_spec("transformer")
    with pytest.raises(ValueError, match="unknown model"):
        forecasting.model_training_run(spark, "nowhere", ["basis", "transformer"])


def test_intervals_hold_their_share(trained):
    found, fitted = trained
    for level in (0.5, 0.9):
        got = pooled.forecast(found.blocks, None, fitted[1], F.col("validation_end"), F.col("test_end") - 24, level=level)
        inside = got.agg(F.avg(F.col("y").between(F.col("low"), F.col("high")).cast("int")), F.min(F.col("yhat") - F.col("low")), F.min(F.col("high") - F.col("yhat"))).first()
        assert inside[0] == pytest.approx(level, abs=0.08) and inside[1] >= 0 and inside[2] >= 0


@pytest.fixture(scope="module")
def store(spark, panel, tmp_path_factory):
    """A folder with trained models, and the observations that they were trained on."""
    folder = str(tmp_path_factory.mktemp("store"))
    station_rows = panel.select(F.substring("unique_id", 4, 9).cast("bigint").alias("STN"), "ds", *(F.col(c).cast("double").alias(c) for c in ["y", *WEATHER]), F.monotonically_increasing_id().alias("ingest_order"))
    station_rows.write.parquet(f"{folder}/data/observations.parquet")
    forecasting.model_training_run(spark, f"{folder}/data", list(linear.MODELS), out_dir=f"{folder}/models")
    return folder


def test_a_stored_model_needs_nothing_but_the_last_week(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(pooled, "training_scaling", None)  # nothing may be computed anew
    before = forecasting.next_day_forecast(spark, f"{store}/data", f"{store}/models").toPandas()
    assert len(before) == 4 * 4 * 24 and ((before.low <= before.yhat) & (before.yhat <= before.high)).all()
    assert (before.ds - before.issued_at == pd.to_timedelta(before.step, "h")).all()
    rows = spark.read.parquet(f"{store}/data/observations.parquet")
    last = rows.groupBy("STN").agg(F.max("ds").alias("last"))
    older = F.col("ds") <= F.col("last") - F.expr("interval 168 hours")
    changed = rows.join(last, "STN").withColumns({c: F.when(older, F.col(c) * 3 + 5).otherwise(F.col(c)) for c in ("y", "FH")}).drop("last")
    changed.write.parquet(f"{tmp_path}/observations.parquet")
    after = forecasting.next_day_forecast(spark, str(tmp_path), f"{store}/models").toPandas()
    both = before.merge(after, on=["model", "unique_id", "step"])
    assert len(both) == len(before) and np.allclose(both.yhat_x, both.yhat_y) and np.allclose(both.low_x, both.low_y)


def test_missing_models_are_named(spark, store):
    with pytest.raises(ValueError, match="no stored model: transformer"):
        forecasting.newest_models(spark, f"{store}/models", ["basis", "transformer"])


def test_nothing_is_learnt_from_the_folds(panel, spark):
    """Stations of all lengths: changing the hours of the folds changes no weight and no scaling."""
    short = seasonal_panel(spark, (1200, 400, 365, 200, 178, 30))
    ends = blocks.split_periods(short, SPEC)
    before_folds = F.col("last_hour") - SPEC.horizon * SPEC.n_windows
    periods = blocks.periods_before(ends, before_folds, SPEC)
    in_folds = blocks.epoch_hours("ds") > before_folds
    changed = short.join(ends.select("unique_id", "last_hour"), "unique_id").withColumn("y", F.when(in_folds, F.col("y") * 9).otherwise(F.col("y"))).drop("last_hour")
    found = []
    for rows in (short, changed):
        training_set = pooled.training_set(rows, periods, SPEC)
        found.append((training_set.scaling, pooled.fit(training_set, [linear.MODELS["covariate"]], epochs=2)[0].weights))
    assert found[0][0] == found[1][0] and np.allclose(found[0][1], found[1][1])


def test_one_series_is_fitted_as_by_the_pooled_fit(panel):
    """With a single series both ways see the same windows."""
    one = panel.where("unique_id = 'ST_2'")
    found = pooled.training_set(one, blocks.split_periods(one, SPEC), SPEC)
    together = pooled.fit(found, [linear.MODELS["memory"]], epochs=2)[0]
    alone = station.fit_each_series(one, [linear.MODELS["memory"]], SPEC, epochs=2).first()
    assert np.allclose(np.array(alone["weights"]), together.weights, atol=1e-4)


def test_fitting_passes_have_tasks_to_spare(panel, many_tasks):
    found = pooled.training_set(panel, blocks.split_periods(panel, SPEC), SPEC)
    assert found.blocks.rdd.getNumPartitions() == many_tasks


def test_blocks_are_not_sorted_to_learn_their_periods(spark, panel, monkeypatch):
    monkeypatch.setattr(type(panel), "checkpoint", lambda rows: rows)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = pooled.stored_blocks(panel, blocks.split_periods(panel, SPEC), SPEC.encoder_hours, SPEC.horizon)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_stations_trained_alone_are_dealt_over_all_tasks(panel, many_tasks):
    assert station.fit_each_series(panel, [linear.MODELS["memory"]], SPEC, epochs=1).rdd.getNumPartitions() == many_tasks
