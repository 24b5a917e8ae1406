"""hourcast: hourly time-series preparation, forecasting and monitoring on Apache Spark.

The library turns raw station feeds and landed archives into gap-free hourly panels,
derives calendar features, cuts train/validation/test windows, fits and backtests
direct multi-step forecasters for every series at once, scores outside forecasts,
compares experiment runs, answers forecast requests and summarises the service's
access log in batch or as a stream.

Layout:

* ``sources``     readers for landed archives, training logs and stored tables
* ``functions``   column expressions (calendar features, time arithmetic, metrics)
* ``operators``   DataFrame -> DataFrame building blocks
* ``forecasting`` feature maps, distributed fitting, prediction and backtests
* ``streaming``   Structured Streaming jobs with checkpointed, idempotent sinks
* ``plans``       end-to-end jobs that read a folder of tables and return a result
"""

from hourcast.config import ForecastSpec

__all__ = ["ForecastSpec"]
