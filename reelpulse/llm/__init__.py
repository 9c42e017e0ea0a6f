"""Preparing text corpora for language-model training.

Repeated passages, personal data, main text of web pages, near-repeated
lines, sequence packing, toxicity, quality rules and scores, near-duplicate
documents and benchmark contamination.  Each operator takes and returns
DataFrames; Spark partitions and shuffles the rows, numpy works inside tasks.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with their helpers, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
