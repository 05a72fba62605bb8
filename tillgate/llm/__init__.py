"""Operators that turn a raw corpus into training data for language models.

Annotation operators preserve all input columns and add one struct column, named by the ``into``
argument. An existing column with that name is replaced; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
