"""An incremental star-schema warehouse for CRM data, built from Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so executors only need third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
