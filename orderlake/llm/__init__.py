"""Operators that turn crawled pages and documents into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Each operator documents any other
columns it reads. Additional columns may have any name and never affect the result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
