"""Jobs that score outside forecasts against the station panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import scoring
from hourcast.plans.preparation import built_panel
from hourcast.sources.tables import read_table


def _aligned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    panel = built_panel(spark, data_dir)
    forecasts = read_table(spark, data_dir, "external_forecasts")
    return scoring.align_forecasts(forecasts, panel), panel


def external_forecast_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surviving outside forecast beside the panel's actual temperature at its target hour."""
    return _aligned(spark, data_dir)[0]


def forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned, panel = _aligned(spark, data_dir)
    return scoring.forecast_scores(aligned, panel)


def forecast_scores_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.forecast_scores_by_step(_aligned(spark, data_dir)[0])


def forecast_last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.forecast_last_window(_aligned(spark, data_dir)[0])


def skill_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned, panel = _aligned(spark, data_dir)
    return scoring.skill_vs_naive(aligned, panel)


def model_scores_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.model_scores_overall(_aligned(spark, data_dir)[0])


def forecast_bias_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside models' bias and MAE by target hour of day, to find diurnal errors."""
    return scoring.forecast_bias_by_hour(_aligned(spark, data_dir)[0])
