"""Numerical kernels for the LTV model that run on executors, one batch of rows at a time."""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
