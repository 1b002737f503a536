"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, tokenize and shard.

Each operator takes and returns DataFrames. :mod:`panelkit.llm.queries` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
