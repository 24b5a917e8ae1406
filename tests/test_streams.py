"""Streams resume after a stop without loss or repeats and end equal to the batch result."""

from __future__ import annotations

import os
import tempfile
from hourcast.operators.dedupe import keep_first_delivery
from hourcast.plans import streams
from hourcast.streaming import jobs


def split_into_files(df, folder, parts):
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)


def test_feed_restart_equals_batch_dedupe(spark, sf0001):
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = split_into_files(obs, f"{work}/all", 3)
    src = f"{work}/src"
    os.makedirs(src)
    os.symlink(staged[0], f"{src}/a")
    os.symlink(staged[1], f"{src}/b")
    jobs.observation_feed(stream_of(spark, src, obs.schema), f"{work}/table", f"{work}/ck")
    # Stop, a new file lands, restart with the same checkpoint; one file is replayed as copies.
    os.symlink(staged[2], f"{src}/c")
    os.symlink(staged[0], f"{src}/d")
    jobs.observation_feed(stream_of(spark, src, obs.schema), f"{work}/table", f"{work}/ck")
    got = spark.read.parquet(f"{work}/table").select(*jobs.DEDUPE_COLUMNS)
    want = keep_first_delivery(obs).select(*jobs.DEDUPE_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def backlog(spark, sf0001, table):
    """A data folder whose ``table`` lies in five files, and a folder for the job."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    rows.repartition(5).write.parquet(f"{work}/data/{table}.parquet")
    return rows, f"{work}/data", f"{work}/out"


def batches(folder):
    return [f for f in os.listdir(folder) if f.startswith("batch=")]


def test_feed_merges_a_backlog_of_files_at_once(spark, sf0001):
    rows, data, out = backlog(spark, sf0001, "observations")
    got = streams.observation_feed_stream(spark, data, out)
    assert batches(f"{out}/checkpoint/_staging") == ["batch=0"]
    assert got.count() == rows.select("STN", "ds").distinct().count()


def test_request_rates_take_a_backlog_of_files_at_once(spark, sf0001):
    rows, data, out = backlog(spark, sf0001, "request_log")
    got = streams.request_rate(spark, data, out)
    assert batches(f"{out}/slots") == ["batch=0"]
    assert got.agg({"count": "sum"}).first()[0] == 20 * rows.select("event_id").distinct().count()


def test_request_counts_take_a_backlog_of_files_at_once(spark, sf0001):
    rows, data, out = backlog(spark, sf0001, "request_log")
    got = streams.request_counts(spark, data, out)
    assert batches(f"{out}/checkpoint/counts") == ["batch=0"]
    assert got.agg({"count": "sum"}).first()[0] == rows.select("event_id").distinct().count()


def test_stored_requests_take_a_file_per_task_and_not_per_day(spark, sf0001):
    rows, data, out = backlog(spark, sf0001, "request_log")
    streams.request_counts(spark, data, out)
    files = [f for _, _, names in os.walk(f"{out}/checkpoint/requests") for f in names if f.endswith(".parquet")]
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions")) < rows.selectExpr("date(ts)").distinct().count()


def test_of_lines_with_one_id_the_earliest_counts(spark, sf0001):
    """The lines are made up for the test: each request's later line comes first and has another status."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(f"{sf0001}/request_log.parquet").schema
    rows = spark.range(40).selectExpr(
        "id div 2 as event_id", "timestamp_seconds(1000 - id % 2) as ts", "'GET' as method", "'/' as path", "if(id % 2 = 0, '500', '200') as status",
        "0.1D as duration_s", "cast(null as bigint) as request_id",
    )
    rows.select(log.names).coalesce(1).write.parquet(f"{work}/data/request_log.parquet")
    assert [tuple(r) for r in streams.request_counts(spark, f"{work}/data", f"{work}/out").collect()] == [("GET", "/", "200", 20)]
