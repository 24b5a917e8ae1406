"""Epoch selection and the model comparison on hand-made run records and logs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from hourcast.operators import runs

LOG_SCHEMA = (
    "run_id string, epoch int, step bigint, train_loss_epoch double, train_loss_step double, val_MAE double, "
    "val_MAPE double, val_MASE double, val_RMSE double, val_SMAPE double, val_loss double"
)


def val_lines(run, losses, steps_per_epoch=10):
    rows = []
    for e, loss in enumerate(losses):
        last = (e + 1) * steps_per_epoch - 1
        rows.append((run, e, last - 5, None, 1.0, None, None, None, None, None, None))
        rows.append((run, e, last, None, None, loss, None, None, None, None, loss))
        rows.append((run, e, last, 1.5, None, None, None, None, None, None, None))
    return rows


@pytest.fixture()
def log(spark):
    rows = val_lines("short", [2.2540, 2.3663, 2.3716, 2.2874])
    rows += val_lines("long", [1.6344, 1.0939, 1.1925, 1.3240, 1.2879])
    rows += val_lines("long", [1.6344])  # a resumed run re-logs its first epoch exactly
    rows += [("steps", 0, 49, None, 2.0, None, None, None, None, None, None)]
    rows += val_lines("nan", [float("nan"), 3.0])
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_model_comparison_fixture(spark):
    roster = spark.createDataFrame(
        [(1, "a", True, "first"), (2, "b", False, "second"), (3, "c", False, "third")],
        "position int, model string, uses_covariates boolean, description string",
    )
    t0 = datetime(2024, 1, 1)

    def run(rid, k, model, status, metrics):
        params = {"model": model} if model is not None else {}
        return (rid, "exp", rid, status, t0 + timedelta(hours=k), None, params, metrics)

    rows = [
        run("r1", 1, "a", "FINISHED", {"test_mae": 1.0, "test_rmse": 2.0, "val_loss": 3.0}),
        run("r2", 2, "a", "FINISHED", {"test_mae": 1.5, "test_rmse": 2.5, "val_loss": 3.5}),
        run("r3", 3, "a", "FAILED", {"test_mae": 9.0}),
        run("r4", 4, "b", "FINISHED", {"test_mae": 4.0, "test_rmse": 5.0}),
        run("r5", 5, "zzz", "FINISHED", {"test_mae": 0.1}),
        run("r6", 6, None, "FINISHED", {"test_mae": 0.2}),
        run("r7", 7, "Basis", "FINISHED", {"test_mae": 0.3}),
    ]
    schema = (
        "run_id string, experiment string, run_name string, status string, start_time timestamp, end_time timestamp, "
        "params map<string,string>, metrics map<string,double>"
    )
    runs_df = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in runs.model_comparison(runs_df, roster, "exp").collect()]
    assert got == [(1, "a", "r2", 1.5, 2.5, 3.5), (2, "b", "r4", 4.0, 5.0, None), (3, "c", None, None, None, None)]
    with pytest.raises(ValueError, match="experiment not found"):
        runs.eligible_runs(runs_df, roster, "nope")
    ranked = runs.recent_runs(runs_df, "exp", n=3).collect()
    assert [r["run_id"] for r in ranked] == ["r7", "r6", "r5"]
    assert [r["rank"] for r in ranked] == [1, 2, 3]
