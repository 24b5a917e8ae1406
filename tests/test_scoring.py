"""Forecast scores on the metrics fixture and the naive backtest law."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from hourcast.operators import scoring


def test_metric_fixture(spark):
    # History 4, 6, 10 ends at the origin; targets follow it.
    origin = datetime(2024, 1, 1, 2)
    panel_rows = [("ST_1", datetime(2024, 1, 1, i), float(v)) for i, v in enumerate([4, 6, 10])]
    panel_rows += [("ST_1", origin + timedelta(hours=k), float(v)) for k, v in [(1, 10), (2, 20), (4, 40)]]
    panel_rows += [("ST_1", origin + timedelta(hours=3), float(30))]
    panel = spark.createDataFrame(panel_rows, "unique_id string, ds timestamp_ntz, y float")
    aligned = spark.createDataFrame(
        [
            ("m", 1, origin, 1, origin + timedelta(hours=1), 12.0, 10.0),
            ("m", 1, origin, 2, origin + timedelta(hours=2), 18.0, 20.0),
            ("m", 1, origin, 3, origin + timedelta(hours=3), 5.0, float("nan")),
            ("m", 1, origin, 4, origin + timedelta(hours=4), 44.0, 40.0),
        ],
        "model string, stn bigint, issued_at timestamp_ntz, step int, target_ds timestamp_ntz, yhat double, y double",
    )
    aligned = aligned.withColumn("y", scoring.nan_to_null("y"))
    r = scoring.forecast_scores(aligned, panel).first()
    assert r["n"] == 3
    assert r["mae"] == pytest.approx(2.6667, abs=1e-4)
    assert r["rmse"] == pytest.approx(2.8284, abs=1e-4)
    assert r["mape"] == pytest.approx(0.1333, abs=1e-4)
    assert r["smape"] == pytest.approx(0.1274, abs=1e-4)
    assert r["mase"] == pytest.approx(0.8889, abs=1e-4)


def test_surviving_forecast_is_the_reissue(spark):
    t = datetime(2024, 1, 1)
    fc = spark.createDataFrame(
        [
            (1, "m", 7, t, 1, t + timedelta(hours=1), 1.0),
            (5, "m", 7, t, 1, t + timedelta(hours=1), 2.0),
            (5, "m", 7, t, 1, t + timedelta(hours=1), 2.0),
            (3, "m", 7, t, 2, t + timedelta(hours=2), float("nan")),
        ],
        "forecast_id bigint, model string, stn bigint, issued_at timestamp_ntz, step int, target_ds timestamp_ntz, yhat double",
    )
    got = {r["step"]: r["yhat"] for r in scoring.surviving_forecasts(fc).collect()}
    assert got == {1: 2.0, 2: None}
