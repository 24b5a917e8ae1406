"""Streams over tables stored as folders of part files give the batch results."""

from __future__ import annotations

import pytest

from hourcast.plans import preparation
from hourcast.operators.panel import read_panel


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name in ("observations", "forecast_requests", "request_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(df) -> list:
    return sorted(map(str, df.collect()))


def test_one_series_of_a_stored_panel(spark, sf0001, tmp_path):
    panel = preparation.station_panel(spark, sf0001, out_dir=f"{tmp_path}/panel", prefix="")
    assert dict(panel.dtypes)["unique_id"] == "string"
    name = panel.first()["unique_id"]
    assert {r[0] for r in read_panel(spark, f"{tmp_path}/panel", name).select("unique_id").distinct().collect()} == {name}
    with pytest.raises(ValueError, match="no series"):
        read_panel(spark, f"{tmp_path}/panel", "absent")
