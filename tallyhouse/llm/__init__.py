"""Operators that turn a text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns; ``jobs`` applies each to the tables in a directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
