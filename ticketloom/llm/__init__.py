"""Operators that turn a large corpus into training data for language models.

Each module holds one operator that takes and returns DataFrames; `jobs` applies them to the input
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
