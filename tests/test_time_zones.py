"""Wall-clock results must not depend on the session's time zone, clock changes included."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from hourcast.functions.timecols import on_the_hour
from hourcast.operators.panel import station_panel
from hourcast.operators.splits import time_index

COLUMNS = "ingest_order long, STN long, ds timestamp_ntz, y double, FH double, FF double, FX double, U double, P double, Q double, RH double"


@pytest.fixture(params=["UTC", "Europe/Amsterdam"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("start", [datetime(2022, 3, 27), datetime(2022, 10, 30)])
def test_panel_has_each_hour_once(spark, zone, start):
    hours = [0, 1, 2, 4, 5]  # 03:00 is filled in
    rows = [(i, 7, start + timedelta(hours=h), float(h), *[1.0] * 7) for i, h in enumerate(hours)]
    panel = station_panel(spark.createDataFrame(rows, COLUMNS))
    got = panel.orderBy("ds").collect()
    assert [r["ds"] for r in got] == [start + timedelta(hours=h) for h in range(6)]
    assert [r["y"] for r in got] == pytest.approx(range(6))
    assert sorted(r["time_idx"] for r in time_index(panel).collect()) == list(range(6))


def test_half_hours_are_off_the_grid(spark, zone):
    df = spark.sql("select explode(array(timestamp_ntz'2022-03-27 02:00:00', timestamp_ntz'2022-03-27 02:30:00', timestamp_ntz'2022-03-27 02:00:00.5')) ds")
    assert sorted(r[0] for r in df.select(on_the_hour("ds")).collect()) == [False, False, True]
