"""Prepare text corpora for training language models: filter, deduplicate, scan, mix, score and pack.

The operators take and return DataFrames; `jobs` applies each of them to a data directory. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
