"""Training corpus preparation: filtering, deduplication, mixing, formatting and tokenization.

Operators take DataFrames and return a DataFrame. They expect the column names defined in `tables`, and each documents
how it handles null, empty and duplicate rows. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
