"""Jobs that prepare the station feed: profiles, dedupe, the panel and its derived tables.

Each job takes a Spark session and the folder holding the stored tables and
returns a DataFrame.  Jobs that build on the panel compute it once and write it
below the shared ``spark.checkpoint.dir``.  The several passes that read it
(bounds, joins, windows) then neither rebuild it nor read columns they don't use,
and a lost executor does not force a recomputation from the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import DEFAULT_SPEC, ForecastSpec, new_run_dir
from hourcast.operators import panel as panel_ops
from hourcast.operators import quality, splits, windows
from hourcast.operators.dedupe import keep_first_delivery
from hourcast.sources.tables import read_table, require_rows


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def built_panel(spark: SparkSession, data_dir: str, prefix: str = "ST_") -> DataFrame:
    """The station panel of the folder's observations, stored for reuse."""
    path = new_run_dir(spark, "panel")
    panel_ops.station_panel(observations(spark, data_dir), prefix=prefix).write.parquet(path)
    return spark.read.parquet(path)


def observation_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per station and timestamp: the earliest delivered one."""
    return keep_first_delivery(observations(spark, data_dir))


def observation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station quality profile of the raw feed."""
    return quality.observation_quality(observations(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station hourly span and hours present, missing and with known temperature."""
    return quality.station_coverage(observations(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive missing hours inside each station's span."""
    return quality.gap_report(observations(spark, data_dir))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station directory joined with feed volume, coverage and panel size."""
    return quality.station_summary(read_table(spark, data_dir, "stations"), observations(spark, data_dir))


def station_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "ST_") -> DataFrame:
    """Build the gap-free hourly panel, write it partitioned by station and return the stored rows."""
    obs = observations(spark, data_dir)
    require_rows(obs, "observations")
    out = out_dir or new_run_dir(spark, "station_panel")
    panel_ops.write_panel(panel_ops.station_panel(obs, prefix=prefix), out)
    return panel_ops.read_panel(spark, out)


def panel_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill-only panel with imputation flags."""
    return panel_ops.causal_panel(observations(spark, data_dir))


def panel_imputation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: panel hours and how many had their temperature or covariates imputed."""
    return panel_ops.imputation_share(observations(spark, data_dir))


def last_value_forecast(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Each station's last known temperature repeated for the next H hours."""
    return windows.last_value_forecast(observations(spark, data_dir), horizon)


def time_index(spark: SparkSession, data_dir: str, per_key: bool = False) -> DataFrame:
    return splits.time_index(built_panel(spark, data_dir), per_key)


def split_cutoffs(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    return splits.split_cutoffs(built_panel(spark, data_dir), spec)


def split_counts(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC, strict: bool = False) -> DataFrame:
    return splits.split_counts(built_panel(spark, data_dir), spec, strict)


def temporal_split(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    return splits.temporal_split(built_panel(spark, data_dir), spec)


def target_stats(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    return splits.target_stats(built_panel(spark, data_dir), spec)


def covariate_stats(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    return splits.covariate_stats(built_panel(spark, data_dir), spec)


def scaled_panel(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    return splits.scaled_panel(built_panel(spark, data_dir), spec)


def feature_roles(spark: SparkSession, data_dir: str, role: str = "calendar", spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    return splits.feature_roles(built_panel(spark, data_dir), role, spec)


def window_dataset(
    spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC, out_dir: str | None = None, covariates: Sequence[str] = ()
) -> DataFrame:
    """Build every full window with its split, write it partitioned by split and return it.

    Each of the panel columns in ``covariates`` adds ``<c>_hist`` and ``<c>_future``.
    """
    out = out_dir or new_run_dir(spark, "window_dataset")
    built = windows.window_dataset(built_panel(spark, data_dir), spec, covariates)
    windows.write_windows(built, out)
    return spark.read.parquet(out).select(built.columns)


def flatten_windows(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    rows = windows.window_rows(built_panel(spark, data_dir), spec)
    return windows.flatten_windows(rows, spec.horizon)


def backtest_folds(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    return windows.backtest_folds(built_panel(spark, data_dir), spec)


def naive_backtest(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """How well does repeating the last value forecast each station a day ahead over its last week?"""
    return windows.naive_backtest(built_panel(spark, data_dir), spec)
