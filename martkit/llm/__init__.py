"""Operators that prepare a text corpus for training language models.

They read the columns `doc_id` (bigint) and `text`, plus `source` where documented. Null text is always
treated as empty. Other columns are ignored or passed through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
