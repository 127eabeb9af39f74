"""Preparing text corpora for language-model training: cleaning, deduplication, mixing and sharding.

Each module holds one operator on a DataFrame of documents (or vectors).
``queries`` applies them to the tables ``documents``, ``embeddings``,
``labels`` and ``benchmark`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so these need
# NumPy and PyArrow but no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
