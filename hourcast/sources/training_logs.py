"""Training logs written as CSV files, one per run, whose headers differ between runs.

A log file starts with a header naming its columns (``epoch,step,...``); runs
that validate with MASE carry one more column than those that do not, and runs
stopped before their first validation carry only the step loss.  The files are
read as text in one scan; each file's header is found by an aggregate and every
line is mapped onto it by position, so all header shapes land in one typed
table without a per-file loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators.epochs import LOSS_COLUMNS

# By default the run id is the name of the folder holding the metrics file.
RUN_FROM_PATH = r"([^/]+)/[^/]+$"


def read_training_logs(spark: SparkSession, paths: Sequence[str] | str, run_from_path: str = RUN_FROM_PATH) -> DataFrame:
    """All lines of the CSV logs as ``run_id, epoch, step`` and the eight loss columns (absent ones NULL)."""
    text = spark.read.text(list(paths) if not isinstance(paths, str) else paths).select(
        F.input_file_name().alias("_file"), F.col("value").alias("_line")
    )
    text = text.where(F.trim("_line") != "")
    is_header = F.split("_line", ",")[0] == "epoch"
    headers = text.where(is_header).groupBy("_file").agg(F.first("_line").alias("_header"))
    lines = text.where(~is_header).join(headers, "_file")
    fields = F.map_from_arrays(F.split("_header", ","), F.split("_line", ",", -1))

    def value(name: str, cast: str):
        raw = F.try_element_at(fields, F.lit(name))
        return F.when(F.trim(raw) != "", F.trim(raw)).try_cast(cast)

    return lines.select(
        F.regexp_extract("_file", run_from_path, 1).alias("run_id"),
        value("epoch", "int").alias("epoch"),
        value("step", "bigint").alias("step"),
        *[value(c, "double").alias(c) for c in LOSS_COLUMNS],
    )
