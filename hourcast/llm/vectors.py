"""Embeddings as vectors of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def scaled(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``: floor(256 * entry) of each entry, without the rows whose vector is null or holds nulls or non-finite entries.

    Entries beyond the range of a long count as its end.  Vectors shorter than the longest
    one are filled up with zeros.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = vectors.where(F.col(column).isNotNull() & finite)
    rows = rows.withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("long")))
    longest = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))


def matrix_of(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)
