"""Latency buckets, rate and p95 on the twenty-request fixture; stream equals batch."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hourcast.operators import telemetry
from hourcast.streaming import jobs

LOG_SCHEMA = "event_id bigint, ts timestamp, method string, path string, status string, duration_s double, request_id bigint"
T0 = datetime(2024, 3, 1, 12, 0, 0, tzinfo=timezone.utc)


def fixture_rows():
    durations = [0.02] * 10 + [0.08] * 8 + [0.4] * 2
    return [(i, T0 + timedelta(seconds=i), "POST", "/forecast", "200", d, None) for i, d in enumerate(durations)]


def test_histogram_fixture(spark):
    log = spark.createDataFrame(fixture_rows() + [fixture_rows()[0]], LOG_SCHEMA)  # one line shipped twice
    r = telemetry.latency_histogram(log).first()
    assert r["count"] == 20
    b = dict(zip(telemetry.BUCKET_BOUNDS + [float("inf")], r["buckets"]))
    assert (b[0.025], b[0.1], b[0.5], b[float("inf")]) == (10, 18, 20, 20)


def test_rate_and_p95_fixture(spark):
    log = spark.createDataFrame(fixture_rows(), LOG_SCHEMA)
    rate = telemetry.request_rate(log).where(F.col("window_start") == F.lit(T0)).first()
    assert rate["count"] == 20 and rate["rate"] == pytest.approx(0.0667, abs=1e-4)
    assert telemetry.request_rate(log).select("window_start").distinct().count() == 20 + 1
    p95 = telemetry.latency_p95(log).where(F.col("window_start") == F.lit(T0)).first()
    assert p95["total"] == 20 and p95["p95"] == pytest.approx(0.375)


def test_stream_equals_batch_with_late_lines(spark):
    rows = fixture_rows()
    late = [(100, T0 - timedelta(hours=3), "get", "/forecast/", "500", 0.3, None)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/src/part1")
    spark.createDataFrame(late + rows[:3], LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/src/part2")
    schema = spark.createDataFrame(rows, LOG_SCHEMA).schema
    stream = (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{folder}/src")
    )
    jobs.request_counts(stream, f"{folder}/counts", f"{folder}/ck_counts")
    jobs.request_slots(stream, f"{folder}/slots", f"{folder}/ck_slots")
    batch = spark.createDataFrame(rows + late + rows[:3], LOG_SCHEMA)
    want_counts = sorted(map(tuple, telemetry.request_counts(batch).collect()))
    got_counts = sorted(map(tuple, spark.read.parquet(f"{folder}/counts").select("method", "path", "status", "count").collect()))
    assert got_counts == want_counts
    want_rates = sorted(map(tuple, telemetry.request_rate(batch).collect()))
    got_rates = sorted(map(tuple, telemetry.rates_of_slots(spark.read.parquet(f"{folder}/slots")).collect()))
    assert got_rates == want_rates


def test_percentiles_within_rank_tolerance(spark, sf001):
    import math

    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    got = {(r["method"], r["path"], r["hour"]): r for r in telemetry.latency_percentiles(log).collect()}
    events = telemetry.distinct_events(log).where(F.col("duration_s").isNotNull()).select(
        "method", "path", telemetry.floor_instant("ts", 3600).alias("hour"), "duration_s"
    )
    groups = {}
    for r in events.collect():
        groups.setdefault((r["method"], r["path"], r["hour"]), []).append(r["duration_s"])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (key, col)


def test_latency_by_size_bands(spark):
    points = [0, None, 1, 9, 10, 99, 100, 100, 100, 1000]
    rows = [(p, i / 10) for i, p in enumerate(points)] + [(5, None), (5, float("nan"))]
    got = telemetry.latency_by_size(spark.createDataFrame(rows, "points int, duration_s double")).orderBy("points_from").collect()
    assert [(r["points_from"], r["n"]) for r in got] == [(0, 2), (1, 2), (10, 2), (100, 3), (1000, 1)]
    assert [got[3][q] for q in ("p50", "p95", "p99")] == [0.7, 0.8, 0.8]
