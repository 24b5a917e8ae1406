"""Jobs over experiment tracking: run records, training logs and model comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import new_run_dir
from hourcast.operators import epochs, runs as run_ops
from hourcast.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_roster")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_metrics")


def busiest_experiment(runs: DataFrame) -> str:
    """The experiment with the most run records (smallest name on ties): the default subject."""
    row = runs.groupBy("experiment").count().orderBy(F.col("count").desc(), F.col("experiment")).first()
    if row is None:
        raise ValueError("runs holds no rows")
    return row["experiment"]


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.run_params(_runs(spark, data_dir))


def eligible_runs(spark: SparkSession, data_dir: str, experiment: str | None = None) -> DataFrame:
    runs = _runs(spark, data_dir)
    return run_ops.eligible_runs(runs, _roster(spark, data_dir), experiment or busiest_experiment(runs))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.latest_runs(_runs(spark, data_dir), _roster(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str, experiment: str | None = None, n: int = 200) -> DataFrame:
    runs = _runs(spark, data_dir)
    return run_ops.recent_runs(runs, experiment or busiest_experiment(runs), n)


def model_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number all finished runs as model versions, name the ones to deploy and write the registry.

    Later runs never change earlier versions, so registering again replaces the table by itself and what is new.
    """
    out = out_dir or new_run_dir(spark, "model_registry")
    run_ops.model_registry(_runs(spark, data_dir), _roster(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def model_comparison(spark: SparkSession, data_dir: str, experiment: str | None = None) -> DataFrame:
    runs = _runs(spark, data_dir)
    return run_ops.model_comparison(runs, _roster(spark, data_dir), experiment or busiest_experiment(runs))


def experiment_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.experiment_comparisons(_runs(spark, data_dir), _roster(spark, data_dir))


def model_comparison_report(
    spark: SparkSession, data_dir: str, experiment: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The evaluate job: compare roster models for one experiment and write CSV and Markdown.

    Fails before writing anything when the experiment has no runs.
    """
    runs = _runs(spark, data_dir)
    exp = experiment or busiest_experiment(runs)
    run_ops.require_experiment(runs, exp)
    comparison = run_ops.model_comparison(runs, _roster(spark, data_dir), exp).checkpoint()
    run_ops.write_comparison_report(comparison, out_dir or new_run_dir(spark, "model_comparison_report"))
    return comparison.drop("position")


def training_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the training log into one typed table tagged by header shape and write it per run."""
    out = out_dir or new_run_dir(spark, "training_log")
    epochs.write_training_log(epochs.training_log_ingest(_log(spark, data_dir)), out)
    return spark.read.parquet(out).select("run_id", "shape", "epoch", "step", *epochs.LOSS_COLUMNS)


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return epochs.epoch_summary(_log(spark, data_dir))


def early_stop_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return epochs.early_stop_epoch(epochs.epoch_summary(_log(spark, data_dir)))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return epochs.best_epoch(epochs.epoch_summary(_log(spark, data_dir)))


def run_epoch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return epochs.run_epoch_report(_runs(spark, data_dir), _log(spark, data_dir))
