"""Numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer, the only accepted integer text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL so that averages skip it, as missing values are skipped."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def known(c: Column | str) -> Column:
    """Neither NULL nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def integer_or_null(text: Column, to: str = "bigint") -> Column:
    """Cast text holding an optionally signed decimal integer; anything else (or overflow) is NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(to))
