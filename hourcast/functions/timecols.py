"""Time arithmetic on ``timestamp_ntz`` and ``timestamp`` columns.

Everything here is independent of the session time zone: wall-clock timestamps
(``timestamp_ntz``) are shifted and compared with interval arithmetic, and
instants (``timestamp``) go through epoch seconds.  ``date_trunc`` is avoided on
``timestamp_ntz`` because it is evaluated through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """``ts`` shifted by a whole number of hours, minutes and seconds kept."""
    n = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", n, col_(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end`` (bigint).

    The difference of wall-clock times is an interval; ``timestamp_diff`` would first take
    both through the session zone, and lose or gain an hour at its clock changes.
    """
    return (col_(end) - col_(start)).cast("interval hour").cast("bigint")


def epoch_hours(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a wall-clock timestamp."""
    return hours_between(epoch_ntz(), ts)


def on_the_hour(ts: Column | str) -> Column:
    """True when minutes, seconds and fractions are all zero."""
    return (F.minute(col_(ts)) == 0) & (F.date_part(F.lit("SECOND"), col_(ts)) == 0)


def floor_instant(ts: Column | str, seconds: int) -> Column:
    """An instant floored to a multiple of ``seconds`` since 1970-01-01 00:00 UTC."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(col_(ts)) / micros) * micros)
