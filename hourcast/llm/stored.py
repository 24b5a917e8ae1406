"""Row keys and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.config import new_run_dir

FILTER_BITS = 2**26


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The table is computed once however often it is read, and later steps survive the
    loss of an executor without computing it again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A join key for document rows that also tells apart rows whose id is null or repeated.

    Rows equal in id and text share a key and get equal results.  Two nulls inside the
    struct compare as equal, so an ordinary join matches them.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))


def wanted_rows(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the one column of ``wanted``, without shuffling most others.

    The wanted keys are first hashed into a filter of a fixed size, 8 MB, which every task gets;
    only rows that it lets through are joined.  ``rows`` must not have columns ``_part`` and ``_marks``.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    name = wanted.columns[0]
    own = slot(F.col(name))
    marks = wanted.groupBy(F.bitmap_bucket_number(own).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("_marks"))
    place = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring("_marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot(key)) == F.col("_part"))
    passed = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    # No semi-join: Spark would move that below the filter and shuffle all rows for it.
    exact = wanted.select(F.col(name).alias("_key")).distinct()
    return likely.where(passed).select(rows.columns).join(exact, key == F.col("_key")).select(rows.columns)


def extended(schema: T.StructType, ddl: str) -> T.StructType:
    """``schema`` followed by the columns that ``ddl`` declares."""
    return T.StructType([*schema.fields, *T.StructType.fromDDL(ddl).fields])
