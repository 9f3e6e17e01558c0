import sys

from pyspark import cloudpickle

# Pickle the tests' stub generators by value so Python workers get them from any working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
