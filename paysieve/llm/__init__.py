"""Corpus preparation for language models: filtering, deduplication, redaction, tokenization, packing and search.

Spark handles partitioning and shuffles; NumPy and Arrow process size-bounded blocks within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
