"""Keep one delivered reading per series and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.operators.common import spread


def keep_first_delivery(
    obs: DataFrame,
    keys: Sequence[str] = ("STN", "ds"),
    order: str | Column = "ingest_order",
) -> DataFrame:
    """One row per ``keys``: the whole row with the smallest ``order``.

    Rows that share an ingest order are identical copies, so any of them is the
    answer.  Values are never merged across rows.  Rows are dealt by key first, so
    a task compares only its own share of the keys, and a station that sends many
    rows is spread by its hours.  Aggregated where they are read, few repeat, and a
    task would hold nearly all rows of its piece of the file.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in obs.columns if c not in keys]
    # One min_by per column keeps the aggregate hashed; a struct of them would have it sorted.
    return spread(obs, *keys).groupBy(*keys).agg(*(F.min_by(c, order_col).alias(c) for c in rest))
