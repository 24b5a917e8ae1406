"""Hand-worked cases for dedupe, the hourly grid, filling and interpolation."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hourcast.operators.dedupe import keep_first_delivery
from hourcast.operators.panel import causal_panel, station_panel

OBS_SCHEMA = (
    "ingest_order bigint, STN bigint, ds timestamp_ntz, y double, FH double, FF double, FX double, "
    "U double, P double, Q double, RH double"
)


def obs_row(order, stn, hour, minute=0, y=None, p=None, q=None):
    return (order, stn, datetime(2024, 1, 1, hour, minute), y, 1.0, 1.0, 1.0, 80.0, p, q, 0.0)


@pytest.fixture()
def small_obs(spark):
    rows = [
        obs_row(1, 1, 0),  # leading gap
        obs_row(2, 1, 1, y=10.0, p=1010.0),
        obs_row(3, 1, 1, y=99.0, p=999.0),  # later delivery of 01:00, dropped
        obs_row(4, 1, 2, minute=30, y=50.0, p=1050.0),  # off the grid, dropped
        obs_row(5, 1, 4, y=16.0, p=1016.0),
        obs_row(6, 1, 6),  # trailing gap
        obs_row(7, 2, 0),  # a second station whose y is never known
        obs_row(8, 2, 3, p=1.0),
        obs_row(5, 1, 4, y=16.0, p=1016.0),  # exact copy
        obs_row(9, 1, 5, y=float("nan"), p=float("nan")),  # NaN counts as missing
    ]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def test_fill_and_interpolate(small_obs):
    rows = station_panel(small_obs).orderBy("ds").collect()
    assert {r["unique_id"] for r in rows} == {"ST_1"}
    assert [r["ds"].hour for r in rows] == [0, 1, 2, 3, 4, 5, 6]
    assert [r["y"] for r in rows] == pytest.approx([10, 10, 12, 14, 16, 16, 16])
    assert [r["P"] for r in rows] == pytest.approx([1010, 1010, 1010, 1010, 1016, 1016, 1016])
    assert all(r["Q"] == 0.0 for r in rows)
    assert all(r[c] is not None for r in rows for c in r.asDict())


def test_panel_does_not_depend_on_partitioning(small_obs):
    a = station_panel(small_obs).collect()
    b = station_panel(small_obs.repartition(7).sortWithinPartitions(F.rand(3))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_causal_panel_flags(small_obs):
    rows = causal_panel(small_obs).orderBy("ds").collect()
    # Hours before the first known temperature give no row; afterwards y is carried forward.
    assert [r["ds"].hour for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r["y"] for r in rows] == pytest.approx([10, 10, 10, 16, 16, 16])
    assert [r["y_imputed"] for r in rows] == [False, True, True, False, True, True]
    assert [r["P"] for r in rows] == pytest.approx([1010, 1010, 1010, 1016, 1016, 1016])
    # Q is never known (7 covariates, Q missing on every kept row).
    assert rows[0]["covariates_imputed"] == 1
    assert rows[1]["covariates_imputed"] == 7


def test_causal_panel_never_looks_ahead(spark, small_obs):
    base = {r["ds"]: r for r in causal_panel(small_obs).collect()}
    later = spark.createDataFrame([obs_row(20, 1, 6, y=-40.0, p=900.0)], OBS_SCHEMA)
    changed = {r["ds"]: r for r in causal_panel(small_obs.unionByName(later)).collect()}
    for ds, row in base.items():
        if ds.hour < 6:
            assert row == changed[ds]


def test_dedupe_keeps_earliest_delivery(small_obs):
    rows = {(r["STN"], r["ds"]): r for r in keep_first_delivery(small_obs).collect()}
    assert rows[(1, datetime(2024, 1, 1, 1))]["ingest_order"] == 2
    assert rows[(1, datetime(2024, 1, 1, 2, 30))]["y"] == 50.0
    assert len(rows) == 8


def test_panels_do_not_depend_on_time_blocks(spark):
    """Values are carried over the ends of blocks, also over blocks without a row or without a known value."""
    readings = [(0, None, None, None), (1, 10.0, None, 3.0), (4, None, 1000.0, None), (11, None, None, None), (12, 21.0, None, None), (19, None, 990.0, None), (23, None, None, None)]
    rows = [obs_row(i, stn, hour, y=y, p=p, q=q) for i, (hour, y, p, q) in enumerate(readings) for stn in (1, 2)]
    obs = spark.createDataFrame(rows, OBS_SCHEMA)
    for build in (station_panel, causal_panel):
        whole = sorted(map(tuple, build(obs).collect()))
        assert len(whole) == (48 if build is station_panel else 46)
        for hours in (1, 3, 5):
            assert sorted(map(tuple, build(obs, block_hours=hours).collect())) == whole
    y = [r["y"] for r in station_panel(obs, block_hours=3).where("unique_id = 'ST_1'").orderBy("ds").collect()]
    assert y == pytest.approx([10.0, *range(10, 22), *[21] * 11])


def test_a_panel_is_filled_by_many_tasks_however_few_its_bytes(small_obs, many_tasks):
    assert station_panel(small_obs).rdd.getNumPartitions() == many_tasks


def test_deliveries_are_compared_by_many_tasks_however_they_are_stored(small_obs, many_tasks):
    assert keep_first_delivery(small_obs.coalesce(1)).rdd.getNumPartitions() == many_tasks
