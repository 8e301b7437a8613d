"""Tallyhouse: a product-analytics warehouse for to-do apps, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
