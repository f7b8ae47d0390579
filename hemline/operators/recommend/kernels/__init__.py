"""Linear algebra kernels that run on executors, one Arrow batch or tile at a time."""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
