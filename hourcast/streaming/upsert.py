"""Idempotent upserts of micro-batches into a partitioned Parquet table.

Without a transactional table format, a batch is merged like this:

1. The batch's rows are reduced to one row per key and the partitions they
   touch are read from the table (partition pruning keeps the rest out).
2. Stored and new rows are merged by keeping, per key, the row that the merge
   rule prefers, and the merged partitions are written to a staging folder
   named after the batch id.
3. Spark's dynamic partition overwrite copies the staged partitions over the
   table's, leaving untouched partitions as they are.

The merge rule must be idempotent (keep the smallest ingest order, keep the
largest running count), so replaying a batch after a failure yields the same
table.  A replayed batch whose staging folder is complete goes straight to
step 3, so a crash during step 3 cannot lose the rows read in step 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def keep_preferred(df: DataFrame, keys: Sequence[str], prefer: Column) -> DataFrame:
    """One row per key: the row with the smallest ``prefer`` value."""
    rest = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), prefer).alias("_r"))
    return kept.select(*keys, *[F.col("_r")[c].alias(c) for c in rest])


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    table_path: str,
    staging_root: str,
    keys: Sequence[str],
    prefer: Column,
    partition_by: str,
) -> None:
    """Upsert one micro-batch into ``table_path`` (see the module docstring).

    A row's key must decide its ``partition_by`` value.
    """
    spark = batch.sparkSession
    staging = f"{staging_root}/batch={batch_id}"
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        updates = keep_preferred(batch, keys, prefer)
        current = read_if_exists(spark, table_path)
        if current is not None:
            # There are as few values as partitions, and the scan skips all others.
            touched = [r[0] for r in batch.select(partition_by).distinct().collect()]
            stored = current.where(F.col(partition_by).isin(touched)).select(*updates.columns)
            updates = keep_preferred(stored.unionByName(updates), keys, prefer)
        updates.write.mode("overwrite").partitionBy(partition_by).parquet(staging)
    staged = spark.read.parquet(staging)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(table_path)
    )
