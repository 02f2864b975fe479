"""Python functions that run inside Spark tasks.

These modules import nothing else from the library and are pickled by value for the executors, so
the library only needs to be installed where jobs are submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
