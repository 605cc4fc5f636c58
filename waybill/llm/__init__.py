"""Prepare text corpora for language-model training: filtering, deduplication, tokenisation and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other columns are ignored,
regardless of their names. Null text is treated as an empty string, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
