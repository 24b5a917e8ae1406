"""The forecasting jobs on stored tables: which stations they cover and what they write."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from hourcast.operators.splits import split_counts
from hourcast.plans import forecasting, preparation


@pytest.fixture(scope="module")
def tested(spark, sf0001) -> dict[str, int]:
    """Test windows of each station that has some."""
    counts = split_counts(preparation.built_panel(spark, sf0001), forecasting.MODEL_SPEC)
    return {r["unique_id"]: r["n_test"] for r in counts.where("n_test > 0").collect()}


def test_scores_cover_every_test_window(spark, sf0001, tested):
    rows = forecasting.model_test_scores(spark, sf0001).collect()
    assert len(rows) == 4 * len(tested) and all(r["n"] == 24 * tested[r["unique_id"]] and r["mae"] <= r["rmse"] for r in rows)
    naive = {}
    for r in rows:
        naive.setdefault(r["unique_id"], set()).add((r["naive_mae"], r["naive_rmse"], r["naive_mase"]))
    assert all(len(v) == 1 for v in naive.values())


def test_the_last_window_ends_with_the_panel(spark, sf0001, tested):
    last = {r["unique_id"]: r["ds"] for r in preparation.built_panel(spark, sf0001).groupBy("unique_id").agg(F.max("ds").alias("ds")).collect()}
    rows = forecasting.model_last_window(spark, sf0001).collect()
    assert len(rows) == 4 * 24 * len(tested) and all(r["ds"] == last[r["unique_id"]] for r in rows if r["step"] == 24)


def test_knowing_the_weather_is_scored_on_the_same_windows(spark, sf0001, tested):
    rows = forecasting.known_weather_gain(spark, sf0001).collect()
    assert {r["unique_id"]: r["n"] for r in rows} == {k: 24 * n for k, n in tested.items()}
    assert all(r["mae_calendar"] > 0 and r["mae_weather"] > 0 and r["mae_calendar"] != r["mae_weather"] for r in rows)


def test_training_run_writes_a_record_and_a_model_each(spark, sf0001, tmp_path):
    runs = forecasting.model_training_run(spark, sf0001, ["basis", "memory"], out_dir=str(tmp_path)).collect()
    assert sorted(r["params"]["model"] for r in runs) == ["basis", "memory"]
    assert all(r["metrics"]["test_mae"] > 0 for r in runs)
    stored = {r[0] for r in spark.read.parquet(f"{tmp_path}/models").select("run_id").distinct().collect()}
    assert stored == {r["run_id"] for r in runs}


def test_reloaded_models_forecast_the_same(spark, sf0001):
    assert [r["max_abs_diff"] for r in forecasting.model_store(spark, sf0001).collect()] == [0.0] * 4
    assert forecasting.batch_predict(spark, sf0001).groupBy("unique_id", "cutoff").count().where("count != 24").isEmpty()


def test_backtest_scores_every_model(spark, sf0001):
    rows = forecasting.model_backtest(spark, sf0001).collect()
    assert len({r["model"] for r in rows}) == 4 and len({r["n"] for r in rows}) == 1 and all(r["mae"] <= r["rmse"] for r in rows)
