"""Shared settings: the forecasting spec, column roles and the job workspace."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Raw measurement columns of an observation row, target first.
MEASURES = ["y", "FH", "FF", "FX", "U", "P", "Q", "RH"]
# Observed weather covariates (everything measured except the target).
WEATHER = ["FH", "FF", "FX", "U", "P", "Q", "RH"]
# Calendar covariates, in panel order.
CALENDAR = ["hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos", "hour", "dow", "month"]
# All sixteen panel covariates, in panel order.
COVARIATES = WEATHER + CALENDAR
# Panel columns in stored order.
PANEL_COLUMNS = ["unique_id", "ds", "y"] + COVARIATES


@dataclass(frozen=True)
class ForecastSpec:
    """History length ``encoder_hours`` (E), horizon (H), backtest windows (N).

    ``per_key`` makes the time origin and the split cutoffs per series instead of
    global; the global default keeps every series' test period out of a pooled
    model's training rows.
    """

    encoder_hours: int = 168
    horizon: int = 24
    n_windows: int = 7
    per_key: bool = False

    def __post_init__(self) -> None:
        if self.encoder_hours < 1 or self.horizon < 1 or self.n_windows < 1:
            raise ValueError("encoder_hours, horizon and n_windows must be positive")


DEFAULT_SPEC = ForecastSpec()


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream state below it, so every
    executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the workspace."""
    return f"{workspace_root(spark)}/hourcast/{job}/{uuid.uuid4().hex}"
