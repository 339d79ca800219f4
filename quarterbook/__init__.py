"""Spark jobs that collect, clean and analyse the quarterly statements of health-plan operators."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
