"""Operators that turn raw text into training data for language models.

Each operator takes DataFrames, reads only the columns named in its arguments, and returns a new
DataFrame, so other input columns never collide with its own. ``queries`` applies the operators
to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value with each task, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
