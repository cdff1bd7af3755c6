"""Operators that turn raw documents into training data for language models.

Each operator module takes and returns DataFrames. The array code that runs inside their tasks is in ``kernels``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
