"""Access to the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when ``df`` is empty (stops at the first row found)."""
    if df.isEmpty():
        raise ValueError(f"{what} holds no rows")
