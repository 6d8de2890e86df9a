"""Purlin turns nested JSON site models of roofs into validated relational tables on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers that run inside tasks by value, so that executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
