"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames, and a job of
(spark, folder) that applies it to the stored tables.  Nothing else in the library
imports this subpackage.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions travel to the executors by value, so these need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
