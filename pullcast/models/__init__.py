"""Models that predict merge outcome and time to close, trained and applied on Spark.

MLlib is used for training wherever it provides the model. Otherwise, Spark splits the rows into bounded blocks,
NumPy computes a partial aggregate for each block inside a task, and Spark combines the results.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
