"""Corpus preparation for language model training: scoring, cleaning, mixing and sharding.

The operators take DataFrames with an integer ``doc_id`` and a ``text`` column; ``queries`` applies
them to a data directory. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
