"""Spark jobs that turn raw files into clean tables, reports and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value with the tasks that call them, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
