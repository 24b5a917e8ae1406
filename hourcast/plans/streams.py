"""Streaming jobs over the folder of stored tables, run to completion with ``availableNow``.

Each job streams one table's files from the folder, writes its sink and
checkpoint below a fresh folder of the workspace, and returns the final sink
contents.  Restarting a job with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import new_run_dir
from hourcast.operators.telemetry import LABELS, rates_of_slots
from hourcast.sources.tables import read_table
from hourcast.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's part files, or the one file that holds it."""
    stored, name = read_table(spark, data_dir, table), f"{table}.parquet"
    if any(f.endswith(f"/{name}") for f in stored.inputFiles()):
        return jobs.read_stream(spark, data_dir, stored.schema, file_glob=name)
    return jobs.read_stream(spark, f"{data_dir.rstrip('/')}/{name}", stored.schema, file_glob="*.parquet")


def observation_feed_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the observation feed as a stream into the deduplicated station-hour table."""
    out = out_dir or new_run_dir(spark, "observation_feed_stream")
    jobs.observation_feed(_stream(spark, data_dir, "observations"), f"{out}/table", f"{out}/checkpoint")
    # Partition values come back in the narrowest type that holds them.
    return spark.read.parquet(f"{out}/table").select(*jobs.DEDUPE_COLUMNS).withColumn("STN", F.col("STN").cast("bigint"))


def forecast_service_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer forecast requests as they arrive; exactly one answer per request across restarts."""
    out = out_dir or new_run_dir(spark, "forecast_service_stream")
    jobs.forecast_answers(_stream(spark, data_dir, "forecast_requests"), f"{out}/answers", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/answers").select("request_id", "error", "h", "n_forecast", "last_value", "response")


def request_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of served requests per method, path and status over the access log as a stream."""
    out = out_dir or new_run_dir(spark, "request_counts")
    jobs.request_counts(_stream(spark, data_dir, "request_log"), f"{out}/counts", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/counts").select(*LABELS, "count")


def request_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests per second over sliding 5-minute windows every 15 s, from the access log as a stream."""
    out = out_dir or new_run_dir(spark, "request_rate")
    jobs.request_slots(_stream(spark, data_dir, "request_log"), f"{out}/slots", f"{out}/checkpoint")
    return rates_of_slots(spark.read.parquet(f"{out}/slots"))
