"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take and return DataFrames. A document table has an integer ``doc_id`` and a ``text`` column;
operators that return documents pass any additional columns through unchanged.
Each module documents how it handles nulls, duplicate rows and other edge cases. Empty input always
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialize the small amount of Python task code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
