"""Product-review analytics on Spark: extract keywords, pros and cons from stored pages."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few helpers that run in Python workers, so executors need
# PySpark, PyArrow and NumPy but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
