"""Calendar features of an hourly timestamp.

``hour`` is 0-23, ``dow`` counts from Monday = 0 and ``month`` is 1-12; each has a
sine and cosine pair with periods 24, 7 and 12.  These are the formulas whose
moments over a long hourly grid reproduce the fitted scalers of the original
training runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ds: Column | str) -> dict[str, Column]:
    """Nine calendar columns (double) keyed by panel name, in panel order."""
    t = F.col(ds) if isinstance(ds, str) else ds
    hour = F.hour(t).cast("double")
    dow = F.weekday(t).cast("double")
    month = F.month(t).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": F.sin(hour * (two_pi / 24.0)),
        "hour_cos": F.cos(hour * (two_pi / 24.0)),
        "dow_sin": F.sin(dow * (two_pi / 7.0)),
        "dow_cos": F.cos(dow * (two_pi / 7.0)),
        "month_sin": F.sin(month * (two_pi / 12.0)),
        "month_cos": F.cos(month * (two_pi / 12.0)),
        "hour": hour,
        "dow": dow,
        "month": month,
    }
