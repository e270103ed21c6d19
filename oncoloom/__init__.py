"""Curate and query somatic-variant cohorts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that its helpers are serialized with each task and executors
# do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
