"""Clean dated forest-loss alerts against a yearly mask of mapped clearings, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need numpy and pyarrow but not this package. Referencing a
# module from a task serializes the whole module, so tasks may only reference modules in ``kernels``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
