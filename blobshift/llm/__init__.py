"""Operators that prepare text corpora for training language models.

Each module holds one operator: exact vector search, document fingerprints,
sequence packing, toxicity scoring, near-duplicate detection, source mixing,
chat formatting, URL filtering, web archives and line deduplication.
``jobs`` applies them to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
