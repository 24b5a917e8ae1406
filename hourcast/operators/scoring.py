"""Scoring point forecasts against the station panel.

Outside forecasts are first reduced to one surviving row per (model, station,
origin, step) with an aggregate, then paired with the panel's actual
temperature by an equi-join on (series, target hour).  Every score is a plain
aggregate with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.numeric import nan_to_null
from hourcast.functions.timecols import add_hours

HISTORY_HOURS = 168


def _series_key(stn: Column, prefix: str) -> Column:
    return F.concat(F.lit(prefix), stn.cast("string"))


def surviving_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per (model, stn, issued_at, step) the row with the largest forecast_id; NaN yhat is NULL."""
    kept = forecasts.groupBy("model", "stn", "issued_at", "step").agg(
        F.max_by("target_ds", "forecast_id").alias("target_ds"), F.max_by("yhat", "forecast_id").alias("yhat")
    )
    return kept.select(
        "model", "stn", "issued_at", "step", "target_ds", nan_to_null("yhat").alias("yhat")
    )


def align_forecasts(forecasts: DataFrame, panel: DataFrame, prefix: str = "ST_") -> DataFrame:
    """Each surviving forecast with the panel's y (double) at its target hour, NULL when absent."""
    fc = surviving_forecasts(forecasts).withColumn("_uid", _series_key(F.col("stn"), prefix))
    actual = panel.select(F.col("unique_id").alias("_uid"), F.col("ds").alias("target_ds"), F.col("y").cast("double").alias("y"))
    return fc.join(actual, ["_uid", "target_ds"], "left").select(
        "model", "stn", "issued_at", "step", "target_ds", "yhat", "y"
    )


def _pairs(aligned: DataFrame) -> DataFrame:
    return aligned.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())


def history_scale(panel: DataFrame, origins: DataFrame, hours: int = HISTORY_HOURS) -> DataFrame:
    """Per (series, origin): mean |y_t - y_(t-1)| over consecutive panel hours in the ``hours`` hours ending at the origin.

    Running sums of the hourly changes are looked up at both ends of the window
    with two equi-joins (the panel is gap-free per series), so the cost is
    linear in the panel plus the origins instead of ``hours`` times either.
    ``origins`` has columns ``_uid`` and ``issued_at``.
    """
    w = Window.partitionBy("unique_id").orderBy("ds")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    y = F.col("y").cast("double")
    steps = panel.select("unique_id", "ds", F.abs(y - F.lag(y).over(w)).alias("_d"))
    prefix = steps.select(
        F.col("unique_id").alias("_uid"),
        "ds",
        F.sum(F.coalesce("_d", F.lit(0.0))).over(running).alias("_s"),
        F.count("_d").over(running).alias("_c"),
    )
    bounds = panel.groupBy(F.col("unique_id").alias("_uid")).agg(
        F.min("ds").alias("_first"), F.max("ds").alias("_last")
    )
    o = origins.join(bounds, "_uid")
    o = o.select(
        "_uid",
        "issued_at",
        F.least(F.col("issued_at"), F.col("_last")).alias("_upper"),
        add_hours("issued_at", -(hours - 1)).alias("_lower"),
        "_first",
    ).where((F.col("_upper") >= F.col("_first")) & (F.col("_upper") > F.col("_lower")))
    # Both ends of each window are looked up in one join: two lookup rows per origin.
    ends = o.select(
        "_uid",
        "issued_at",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("hi"), F.col("_upper").alias("ds")),
                F.struct(F.lit(False).alias("hi"), F.col("_lower").alias("ds")),
            )
        ).alias("_end"),
    ).select("_uid", "issued_at", F.col("_end.hi").alias("_hi"), F.col("_end.ds").alias("ds"))
    j = ends.join(prefix, ["_uid", "ds"], "left").groupBy("_uid", "issued_at").agg(
        F.max(F.when(F.col("_hi"), F.col("_s"))).alias("_s_hi"),
        F.max(F.when(F.col("_hi"), F.col("_c"))).alias("_c_hi"),
        F.max(F.when(~F.col("_hi"), F.col("_s"))).alias("_s_lo"),
        F.max(F.when(~F.col("_hi"), F.col("_c"))).alias("_c_lo"),
    )
    s_lo = F.coalesce("_s_lo", F.lit(0.0))
    c_lo = F.coalesce("_c_lo", F.lit(0))
    d = F.try_divide(F.col("_s_hi") - s_lo, (F.col("_c_hi") - c_lo).cast("double"))
    return j.where(F.col("_s_hi").isNotNull()).select("_uid", "issued_at", d.alias("scale_d"))


def forecast_scores(aligned: DataFrame, panel: DataFrame, prefix: str = "ST_") -> DataFrame:
    """MAE, RMSE, MAPE, SMAPE and MASE per outside model and station."""
    pairs = _pairs(aligned).withColumn("_uid", _series_key(F.col("stn"), prefix))
    scale = history_scale(panel, pairs.select("_uid", "issued_at").distinct())
    j = pairs.join(scale, ["_uid", "issued_at"], "left")
    e = F.col("y") - F.col("yhat")
    ae = F.abs(e)
    denom = F.abs(F.col("y")) + F.abs(F.col("yhat"))
    return j.groupBy("model", "stn").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ae).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.when(F.col("y") != 0, ae / F.abs(F.col("y")))).alias("mape"),
        F.avg(F.when(denom > 0, 2 * ae / denom)).alias("smape"),
        F.avg(F.when(F.col("scale_d") > 0, ae / F.col("scale_d"))).alias("mase"),
    )


def forecast_scores_by_step(aligned: DataFrame) -> DataFrame:
    """Error by lead time, pooled over stations: n, MAE, RMSE and bias (yhat - y)."""
    e = F.col("y") - F.col("yhat")
    return _pairs(aligned).groupBy("model", "step").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(-e).alias("bias"),
    )


def forecast_last_window(aligned: DataFrame) -> DataFrame:
    """Per (model, stn) every aligned row of the latest origin: the data behind an example plot."""
    latest = aligned.groupBy("model", "stn").agg(F.max("issued_at").alias("issued_at"))
    return aligned.join(latest, ["model", "stn", "issued_at"], "left_semi").select(
        "model", "stn", "issued_at", "step", "target_ds", "y", "yhat"
    )


def skill_vs_naive(aligned: DataFrame, panel: DataFrame, prefix: str = "ST_") -> DataFrame:
    """Each model's MAE beside repeating the value at the origin, over exactly the same targets."""
    pairs = _pairs(aligned).withColumn("_uid", _series_key(F.col("stn"), prefix))
    origin = panel.select(F.col("unique_id").alias("_uid"), F.col("ds").alias("issued_at"), F.col("y").cast("double").alias("naive"))
    j = pairs.join(origin, ["_uid", "issued_at"])
    agg = j.groupBy("model", "stn").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae_model"),
        F.avg(F.abs(F.col("y") - F.col("naive"))).alias("mae_naive"),
    )
    skill = F.when(F.col("mae_naive") != 0, 1 - F.col("mae_model") / F.col("mae_naive"))
    return agg.select("model", "stn", "n", "mae_model", "mae_naive", skill.alias("skill"))


def model_scores_overall(aligned: DataFrame) -> DataFrame:
    """Pooled error per outside model over all stations and targets."""
    scored = F.col("y").isNotNull() & F.col("yhat").isNotNull()
    e = F.when(scored, F.col("y") - F.col("yhat"))
    return aligned.groupBy("model").agg(
        F.count(e).alias("n"),
        F.count_distinct(F.when(scored, F.col("stn"))).alias("stations"),
        F.count_if(~scored).alias("unscored"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def forecast_bias_by_hour(aligned: DataFrame) -> DataFrame:
    """Error of each outside model by target hour of day (0-23): n, bias (yhat - y), MAE."""
    e = F.col("yhat") - F.col("y")
    return _pairs(aligned).groupBy("model", F.hour("target_ds").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("bias"), F.avg(F.abs(e)).alias("mae")
    )
