"""Numeric kernels that run on executors, processing one bounded slice of rows at a time.

These modules import nothing else from the library and are pickled by value with the tasks, so executors
need only their third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
