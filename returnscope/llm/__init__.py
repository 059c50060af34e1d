"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, empty input produces empty output, and other
columns are never read. Output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
