"""Incremental refresh of a stored station panel from newly delivered observations.

The stored panel is partitioned by series and a small state table holds the
ingest-order watermark up to which it was built.  A refresh rebuilds every
station that has rows above the watermark from all of its rows, replaces just
those stations' partitions (Spark's dynamic partition overwrite), and only then
records the new watermark.  A stop before the watermark is recorded leaves the
old watermark in place, so rerunning rebuilds the same stations from the same
rows and yields the same panel: no station twice, none lost.

A rebuilt station keeps at least the known temperatures it had, because its
earlier rows still take part and a later delivery never displaces an earlier
one, so the refresh never has to delete a station's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import panel as panel_ops


def write_watermark(spark: SparkSession, state_path: str, watermark: int) -> None:
    """Record a watermark beside the earlier ones: the largest counts, and none is lost if the write stops."""
    spark.createDataFrame([(int(watermark),)], "watermark bigint").coalesce(1).write.mode("append").parquet(state_path)


def read_watermark(spark: SparkSession, state_path: str) -> int:
    row = spark.read.parquet(state_path).agg(F.max("watermark").alias("w")).first()
    if row is None or row["w"] is None:
        raise ValueError(f"no watermark recorded at {state_path}")
    return int(row["w"])


def refresh_panel(
    spark: SparkSession,
    observations: DataFrame,
    panel_path: str,
    state_path: str,
    prefix: str = "ST_",
) -> DataFrame:
    """Merge observations above the stored watermark into the stored panel; return the final panel."""
    watermark = read_watermark(spark, state_path)
    fresh = observations.where(F.col("ingest_order") > watermark)
    stats = fresh.agg(F.max("ingest_order").alias("top")).first()
    if stats is not None and stats["top"] is not None:
        touched = fresh.select("STN").distinct()
        rebuilt = panel_ops.station_panel(observations.join(touched, "STN", "left_semi"), prefix=prefix)
        panel_ops.write_panel(rebuilt, panel_path)
        write_watermark(spark, state_path, int(stats["top"]))
    return panel_ops.read_panel(spark, panel_path)
