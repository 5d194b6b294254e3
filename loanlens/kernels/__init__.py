"""NumPy kernels that run on Arrow batches in executor tasks.

These modules import nothing from the rest of the library and are pickled by value into task closures, so
executors need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
