"""Text corpus preparation for language model training. No other part of the library depends on it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators that add
columns preserve the input columns, overwriting any with the same name. Operators that return a
new table ignore extra input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
