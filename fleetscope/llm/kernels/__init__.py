"""NumPy and Arrow routines that the corpus operators run inside Spark tasks.

They import nothing else from the library and are pickled by value for the executors, so the library
only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
