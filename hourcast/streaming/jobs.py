"""Structured Streaming jobs with checkpointed progress and idempotent sinks.

Each job reads a folder of Parquet files as a stream (new files are picked up as
they land), keeps its progress in a checkpoint folder, and writes to a sink that
a restart cannot double-count:

* ``observation_feed``: upsert of the earliest delivered reading per station-hour.
* ``forecast_answers``: stateless answers into the exactly-once file sink.
* ``request_counts``: distinct requests per label set.
* ``request_slots``: distinct requests per 15-second slot and label set.

Lateness: the telemetry streams count every request however late its line
arrives.  The ids counted so far are kept in a table by day, of which each
batch reads only its own days, so no state grows in the executors' memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast.functions.timecols import floor_instant
from hourcast.operators import requests as req
from hourcast.operators.telemetry import LABELS, SLIDE_SECONDS
from hourcast.streaming.upsert import merge_batch

DEDUPE_COLUMNS = ["STN", "ds", "ingest_order", "y", "FH", "FF", "FX", "U", "P", "Q", "RH"]


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob`` as a stream.

    A micro-batch takes all files that have arrived since the last one.  The jobs below merge each
    batch with what is stored, so a backlog cut into many batches would have the same stored rows
    read and written again for each of them.  ``files_per_batch`` sets a limit where one is needed.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def observation_feed(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Upsert each micro-batch of the feed into the deduplicated station-hour table.

    The table holds, per (STN, ds), the row with the smallest ingest_order.  A
    late row replaces the stored one only when it was delivered earlier; exact
    copies change nothing.  The table is partitioned by month, so a batch rewrites
    the months that it has readings of and not the whole past of its stations.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(
            batch.select(*DEDUPE_COLUMNS, (12 * F.year("ds") + F.month("ds")).alias("month")),
            batch_id,
            table_path,
            f"{checkpoint}/_staging",
            keys=["STN", "ds"],
            prefer=F.col("ingest_order"),
            partition_by="month",
        )

    writer = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/stream")
    return _run(writer, available_now)


def forecast_answers(requests: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Answer each arriving request from its own body into an exactly-once Parquet sink."""
    answers = req.forecast_service(requests)
    writer = answers.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _distinct_requests(log: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None], available_now: bool):
    """Call ``publish`` for each micro-batch with the requests that no earlier batch had, and its number.

    A batch's new requests are stored below the checkpoint in a folder of its number, sorted by day.
    Copies of a line share its time, so only the days in the batch are searched for them, and the
    scan skips most others.  A folder per day would hold a file of every task.  A
    batch that runs again after a stop looks at earlier batches alone and finds the same requests.
    """
    seen = f"{checkpoint}/requests"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, F.floor(F.unix_seconds("ts") / 86400).alias("day")
        # Few lines are copies, so they are dealt by id before any are compared.  A window leaves the
        # others as they are; an aggregate would build every line anew, twice.
        copies = Window.partitionBy("event_id").orderBy("ts")
        dealt = batch.select("event_id", "ts", *LABELS, day).repartition("event_id")
        new = dealt.withColumn("_copy", F.lag(F.lit(True)).over(copies)).where("_copy is null").drop("_copy")
        if batch_id:
            days = [r["day"] for r in batch.select(day).distinct().collect()]
            stored = spark.read.schema(new.select("event_id", "day").schema.add("batch", "long")).parquet(seen)
            earlier = stored.where((F.col("batch") < batch_id) & F.col("day").isin(days))
            new = new.join(earlier, ["day", "event_id"], "left_anti")
        path = f"{seen}/batch={batch_id}"
        new.sortWithinPartitions("day").write.mode("overwrite").parquet(path)
        publish(spark.read.schema(new.schema).parquet(path), batch_id)

    return _run(log.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint}/stream"), available_now)


def request_counts(log: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Running count of distinct requests per method, path and status.

    Each batch's counts are stored under its number.  Their sum, which is sized by the label
    sets, replaces the result table after every batch.
    """
    counts = f"{checkpoint}/counts"

    def publish(new: DataFrame, batch_id: int) -> None:
        own = new.groupBy(*LABELS).agg(F.count("*").alias("count"))
        own.coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")
        every = new.sparkSession.read.schema(own.schema).parquet(counts)
        every.groupBy(*LABELS).agg(F.sum("count").alias("count")).write.mode("overwrite").parquet(out_path)

    return _distinct_requests(log, checkpoint, publish, available_now)


def request_slots(log: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Distinct requests ``n`` per 15-second ``slot`` and label set, from which sliding rates are read.

    Each batch adds its own counts under its number; those of one slot add up.
    """

    def publish(new: DataFrame, batch_id: int) -> None:
        slots = new.groupBy(floor_instant("ts", SLIDE_SECONDS).alias("slot"), *LABELS).agg(F.count("*").alias("n"))
        slots.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return _distinct_requests(log, checkpoint, publish, available_now)
