"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "observations",
    "station_archives",
    "stations",
    "model_roster",
    "runs",
    "train_metrics",
    "external_forecasts",
    "forecast_requests",
    "request_log",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("hourcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """More shuffle partitions than the small tables of the tests would fill."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield 40
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


def duck_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_rows, duck_rows, columns, key=None, rel=1e-6, abs_=1e-6):
    """Compare two row sets irrespective of order, floats within a tolerance.

    Rows are paired after sorting by the ``key`` columns (all columns by default).
    """
    key = list(key or columns)
    pos = [columns.index(k) for k in key]

    def order(row):
        return tuple((row[i] is None, str(row[i])) for i in pos)

    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=order)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=order)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_), f"{c}: {x} != {y} in {ra} vs {rb}"
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), f"{c}: lengths differ"
                for xi, yi in zip(x, y):
                    if isinstance(xi, float):
                        assert math.isclose(xi, float(yi), rel_tol=rel, abs_tol=abs_), f"{c}: {x} != {y}"
                    else:
                        assert xi == yi, f"{c}: {x} != {y}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {rb}"
