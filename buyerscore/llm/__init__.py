"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is
treated as empty, long texts are never truncated, and empty input produces an empty result.
Each operator's docstring describes how it handles null and duplicate IDs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
