"""Cutoffs, window counts, folds, calendar features and the scaler moments law."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hourcast.config import ForecastSpec
from hourcast.functions.calendar import calendar_columns
from hourcast.operators import splits, windows

SPEC = ForecastSpec(encoder_hours=168, horizon=24, n_windows=7, per_key=True)


def hourly_panel(spark, hours, uid="ST_1", start=datetime(2024, 1, 1)):
    rows = [(uid, start + timedelta(hours=i), float(i % 24)) for i in range(hours)]
    return spark.createDataFrame(rows, "unique_id string, ds timestamp_ntz, y float")


@pytest.mark.parametrize(
    "m, val_cut, test_cut, counts",
    [
        (719, 383, 551, (193, 145, 145)),
        (400, 192, 232, (2, 17, 145)),
        (300, 192, 216, (2, 1, 61)),
        (240, 192, 216, (2, 1, 1)),
        (239, 192, 216, (2, 1, 0)),
        (216, 192, 192, (2, 0, 1)),
    ],
)
def test_cutoffs_and_counts(spark, m, val_cut, test_cut, counts):
    panel = hourly_panel(spark, m + 1)
    cut = splits.split_cutoffs(panel, SPEC).first()
    assert (cut["max_idx"], cut["val_cut"], cut["test_cut"]) == (m, val_cut, test_cut)
    row = splits.split_counts(panel, SPEC).first()
    assert (row["n_train"], row["n_validation"], row["n_test"]) == counts
    assert row["ok"] == all(c > 0 for c in counts)
    # The counted windows are exactly the materialised ones.
    built = windows.window_dataset(panel, SPEC).groupBy("split").count().collect()
    got = {r["split"]: r["count"] for r in built}
    assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == counts


def test_strict_split_counts_fail(spark):
    with pytest.raises(ValueError, match="ST_1"):
        splits.split_counts(hourly_panel(spark, 240), SPEC, strict=True)


def test_window_arrays(spark):
    panel = hourly_panel(spark, 720)
    w = windows.window_dataset(panel, SPEC).where(F.col("cutoff") == 551).first()
    assert w["split"] == "test"
    assert w["y_hist"] == [float(i % 24) for i in range(551 - 167, 552)]
    assert w["y_future"] == [float(i % 24) for i in range(552, 576)]


def test_backtest_fold_cutoffs(spark):
    folds = windows.backtest_folds(hourly_panel(spark, 720), SPEC)
    cutoffs = sorted({r["cutoff"] for r in folds.collect()})
    assert cutoffs == [551, 575, 599, 623, 647, 671, 695]
    assert folds.count() == 7 * 24


def test_time_index_per_key(spark):
    a = hourly_panel(spark, 5, "A")
    b = hourly_panel(spark, 5, "B", start=datetime(2024, 1, 1, 3))
    idx = splits.time_index(a.unionByName(b), per_key=False).collect()
    assert min(r["time_idx"] for r in idx if r["unique_id"] == "B") == 3
    idx = splits.time_index(a.unionByName(b), per_key=True).collect()
    assert min(r["time_idx"] for r in idx if r["unique_id"] == "B") == 0


def test_calendar_fixture(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 6),)], "ds timestamp_ntz")
    r = df.select(*[c.alias(n) for n, c in calendar_columns("ds").items()]).first()
    assert (r["hour"], r["dow"], r["month"]) == (6, 0, 1)
    assert r["hour_sin"] == pytest.approx(1.0)
    assert r["dow_cos"] == pytest.approx(1.0)
    assert r["month_sin"] == pytest.approx(0.5)


def test_calendar_moments_law(spark):
    """Over 218,664 hours from 2001-01-01 the calendar moments match the known scalers."""
    grid = spark.range(218_664).select(
        F.timestamp_add("HOUR", F.col("id").cast("int"), F.expr("TIMESTAMP_NTZ'2001-01-01 00:00:00'")).alias("ds")
    )
    cal = calendar_columns("ds")
    r = grid.agg(
        F.avg(cal["hour"]).alias("hm"),
        F.stddev_pop(cal["hour"]).alias("hs"),
        F.avg(cal["dow"]).alias("dm"),
        F.avg(cal["month"]).alias("mm"),
        F.avg(cal["month_sin"]).alias("msm"),
        F.avg(cal["dow_sin"]).alias("dsm"),
        F.avg(cal["month_cos"]).alias("mcm"),
    ).first()
    assert r["hm"] == pytest.approx(11.5)
    assert r["hs"] == pytest.approx(6.9221866, abs=1e-7)
    assert r["dm"] == pytest.approx(2.9993415, abs=1e-7)
    assert r["mm"] == pytest.approx(6.5110306, abs=1e-7)
    assert r["msm"] == pytest.approx(-0.0048191, abs=1e-7)
    assert r["dsm"] == pytest.approx(0.00024044, abs=1e-8)
    assert r["mcm"] == pytest.approx(-0.0042422, abs=1e-7)


def test_target_stats_median_for_series_without_training_rows(spark):
    spec = ForecastSpec(per_key=False)
    long = hourly_panel(spark, 800, "A")
    other = spark.createDataFrame(
        [("B", datetime(2024, 1, 1) + timedelta(hours=i), float(100 + i % 3)) for i in range(800)],
        "unique_id string, ds timestamp_ntz, y float",
    )
    late = hourly_panel(spark, 10, "C", start=datetime(2024, 1, 1) + timedelta(hours=790))
    stats = {r["unique_id"]: r for r in splits.target_stats(long.unionByName(other).unionByName(late), spec).collect()}
    assert stats["C"]["n_train"] == 0
    assert stats["C"]["center"] == pytest.approx((stats["A"]["center"] + stats["B"]["center"]) / 2)
    assert stats["C"]["scale"] == pytest.approx((stats["A"]["scale"] + stats["B"]["scale"]) / 2)


def test_stored_windows_keep_their_covariates(spark, sf0001, tmp_path):
    from hourcast.plans import preparation

    rows = preparation.window_dataset(spark, sf0001, out_dir=f"{tmp_path}/windows", covariates=["FH"])
    assert rows.columns == ["unique_id", "cutoff", "split", "y_hist", "y_future", "FH_hist", "FH_future"]
    sizes = rows.selectExpr("size(FH_hist)", "size(FH_future)").distinct().collect()
    assert [tuple(r) for r in sizes] == [(168, 24)]


def test_windows_of_one_series_are_made_by_several_tasks(spark):
    hours = 9000
    rows = windows.window_rows(hourly_panel(spark, hours)).select("cutoff", "cutoff_ds", "y_hist", "y_future", F.spark_partition_id().alias("task"))
    found = rows.orderBy("cutoff").toPandas()
    assert found["task"].nunique() > 1
    assert len(found) == found["cutoff"].nunique()
    y = [r["y"] for r in hourly_panel(spark, hours).orderBy("ds").select("y").collect()]
    for row in found.iloc[::500].itertuples():
        assert list(row.y_hist) == y[row.cutoff - 167 : row.cutoff + 1]
        assert list(row.y_future) == y[row.cutoff + 1 : row.cutoff + 25]
