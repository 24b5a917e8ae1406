"""Experiment run records: typed parameters, eligibility, latest runs and model comparisons.

Run records are append-only rows with ``params map<string,string>`` and
``metrics map<string,double>``.  Map lookups use ``try_element_at`` so a missing
key is NULL under ANSI mode, and NaN metrics count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.numeric import integer_or_null, nan_to_null

# Run parameters and the integer type each is read as.
INT_PARAMS = {
    "station_id": "bigint",
    "horizon_hours": "int",
    "encoder_hours": "int",
    "n_windows": "int",
    "epochs": "int",
    "batch_size": "int",
    "num_workers": "int",
}
METRICS = ["test_mae", "test_rmse", "val_loss"]


def param(name: str) -> Column:
    return F.try_element_at(F.col("params"), F.lit(name))


def metric(name: str) -> Column:
    return nan_to_null(F.try_element_at(F.col("metrics"), F.lit(name)))


def run_params(runs: DataFrame) -> DataFrame:
    """One row per run with its parameters and metrics as typed columns."""
    return runs.select(
        "run_id",
        "experiment",
        "status",
        "start_time",
        "end_time",
        *[integer_or_null(param(p), t).alias(p) for p, t in INT_PARAMS.items()],
        param("model").alias("model"),
        *[metric(m).alias(m) for m in METRICS],
    )


def require_experiment(runs: DataFrame, experiment: str) -> None:
    if runs.where(F.col("experiment") == experiment).isEmpty():
        raise ValueError(f"experiment not found: {experiment}")


def _eligible(runs: DataFrame, roster: DataFrame) -> DataFrame:
    """Finished runs whose ``model`` parameter is exactly a roster model name."""
    models = roster.select(F.col("model").alias("_roster_model"))
    finished = runs.where(F.col("status") == "FINISHED").select(
        "run_id", "experiment", "start_time", "params", "metrics", param("model").alias("model")
    )
    return finished.join(models, F.col("model") == F.col("_roster_model"), "left_semi")


def eligible_runs(runs: DataFrame, roster: DataFrame, experiment: str) -> DataFrame:
    """Finished runs of ``experiment`` whose model is on the roster; fails if the experiment has no runs."""
    require_experiment(runs, experiment)
    scoped = runs.where(F.col("experiment") == experiment)
    return _eligible(scoped, roster).select("run_id", "model", "start_time")


def _latest(runs: DataFrame, roster: DataFrame) -> DataFrame:
    w = Window.partitionBy("experiment", "model").orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    ranked = _eligible(runs, roster).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def latest_runs(runs: DataFrame, roster: DataFrame) -> DataFrame:
    """Newest eligible run per experiment and roster model (ties: smallest run_id), over all runs."""
    return _latest(runs, roster).select("experiment", "model", "run_id", "start_time")


def recent_runs(runs: DataFrame, experiment: str, n: int = 200) -> DataFrame:
    """The ``n`` newest finished runs of an experiment, newest first, ranked from 1."""
    top = (
        runs.where((F.col("experiment") == experiment) & (F.col("status") == "FINISHED"))
        .select("run_id", "start_time", param("model").alias("model"))
        .orderBy(F.col("start_time").desc(), F.col("run_id").asc())
        .limit(n)
    )
    # At most n rows remain, so a single ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("start_time").desc(), F.col("run_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "run_id", "start_time", "model")


def model_registry(runs: DataFrame, roster: DataFrame) -> DataFrame:
    """Finished runs of roster models as numbered versions, with the one to deploy.

    Versions count up by start time per experiment and horizon, since errors over different
    horizons don't compare.  A version is promoted if its test error is below all earlier ones';
    the last promoted version is deployed.
    """
    horizon = integer_or_null(param("horizon_hours"), INT_PARAMS["horizon_hours"]).alias("horizon_hours")
    registered = _eligible(runs, roster).select("run_id", "experiment", horizon, "start_time", "model", metric("test_mae").alias("test_mae"))
    line = Window.partitionBy("experiment", "horizon_hours")
    ordered = line.orderBy("start_time", "run_id")
    best_before = F.min("test_mae").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    versions = registered.withColumns({
        "version": F.row_number().over(ordered).cast("bigint"),
        "promoted": F.col("test_mae").isNotNull() & (best_before.isNull() | (F.col("test_mae") < best_before)),
    })
    last_promoted = F.max(F.when(F.col("promoted"), F.col("version"))).over(line)
    deployed = F.col("version").eqNullSafe(last_promoted).alias("deployed")
    return versions.select("run_id", "experiment", "horizon_hours", "version", "model", "test_mae", "promoted", deployed)


def _comparison_rows(latest: DataFrame, roster: DataFrame) -> DataFrame:
    return roster.select("position", "model").join(
        latest.select("model", "run_id", *[metric(m).alias(m) for m in METRICS]), "model", "left"
    )


def model_comparison(runs: DataFrame, roster: DataFrame, experiment: str) -> DataFrame:
    """One row per roster model in roster order with its latest run's metrics, NULL if never run."""
    scoped = runs.where(F.col("experiment") == experiment)
    rows = _comparison_rows(_latest(scoped, roster), roster)
    return rows.select("position", "model", "run_id", *METRICS).orderBy("position")


def experiment_comparisons(runs: DataFrame, roster: DataFrame) -> DataFrame:
    """The model comparison of every experiment at once: one row per experiment and roster model."""
    grid = runs.select("experiment").distinct().crossJoin(roster.select("position", "model"))
    latest = _latest(runs, roster).select("experiment", "model", "run_id", *[metric(m).alias(m) for m in METRICS])
    return grid.join(latest, ["experiment", "model"], "left").select(
        "experiment", "position", "model", "run_id", *METRICS
    )


def _fmt(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def comparison_markdown(comparison: DataFrame) -> DataFrame:
    """One row holding the Markdown report of a model comparison (roster-sized input)."""
    line = F.concat_ws(
        " | ", _fmt(F.col("model")), _fmt(F.col("run_id")), *[_fmt(F.col(m)) for m in METRICS]
    )
    lines = comparison.select("position", F.concat(F.lit("| "), line, F.lit(" |")).alias("line"))
    header = "\n".join(
        [
            "# Model comparison (latest runs)",
            "",
            "| model | run_id | test_mae | test_rmse | val_loss |",
            "| --- | --- | --- | --- | --- |",
        ]
    )
    body = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))), lambda s: s["line"]), "\n"
    )
    return lines.agg(F.concat(F.lit(header + "\n"), body, F.lit("\n")).alias("value"))


def write_comparison_report(comparison: DataFrame, out_dir: str) -> None:
    """Write ``model_comparison.csv`` (header, nulls as empty fields) and ``MODEL_COMPARISON.md``."""
    table = comparison.select("position", "model", "run_id", *METRICS)
    (
        table.orderBy("position")
        .drop("position")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(f"{out_dir}/model_comparison.csv")
    )
    comparison_markdown(table).coalesce(1).write.mode("overwrite").text(f"{out_dir}/MODEL_COMPARISON.md")
