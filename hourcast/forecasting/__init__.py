"""Linear forecasters: inputs from blocks of the panel, fitting, forecasting and the model store."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions travel to the executors by value, so these need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
