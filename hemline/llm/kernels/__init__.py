"""The arithmetic that runs inside tasks, on one bounded slice of an Arrow batch at a time."""

import sys

from pyspark import cloudpickle

# These functions travel with their tasks, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
