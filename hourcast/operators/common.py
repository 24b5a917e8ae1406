"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate to every row of ``df``.

    ``one_row`` must be an aggregate without grouping keys, which Spark
    guarantees to be exactly one row, so broadcasting it is bounded regardless
    of the data size and no shuffle of ``df`` is needed.
    """
    return df.join(F.broadcast(one_row), on=F.lit(True), how="inner")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` over as many tasks as the session has shuffle partitions, and at least one for each core.

    For steps that need much time or memory per row.  Adaptive execution joins partitions with few
    bytes, and a scan has as few tasks as its files have row groups; neither heeds what follows.
    """
    session = df.sparkSession
    return df.repartition(max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions"))), *keys)

