"""Incremental panel refresh: equals the full rebuild, and a rerun after a stop changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hourcast.operators import panel as panel_ops
from hourcast.plans.refresh import read_watermark, refresh_panel, write_watermark


def _rows(df):
    return sorted(map(tuple, df.select(*panel_ops.PANEL_COLUMNS).collect()))


def test_refresh_and_rerun_after_stop(spark, sf0001):
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    watermark = int(obs.agg(F.percentile_approx("ingest_order", 0.7)).first()[0])
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    panel_path, state = f"{work}/panel", f"{work}/state"
    panel_ops.write_panel(panel_ops.station_panel(obs.where(F.col("ingest_order") <= watermark)), panel_path)
    write_watermark(spark, state, watermark)
    want = _rows(panel_ops.station_panel(obs))

    # A stop after the partitions were replaced but before the watermark was recorded.
    touched = obs.where(F.col("ingest_order") > watermark).select("STN").distinct()
    panel_ops.write_panel(panel_ops.station_panel(obs.join(touched, "STN", "left_semi")), panel_path)
    assert read_watermark(spark, state) == watermark

    got = refresh_panel(spark, obs, panel_path, state)
    assert _rows(got) == want
    assert read_watermark(spark, state) == obs.agg(F.max("ingest_order")).first()[0]
    # Running again with nothing new leaves the panel as it is.
    assert _rows(refresh_panel(spark, obs, panel_path, state)) == want
