"""Prepare text corpora for language-model training: filtering, deduplication, mixing, sharding and formatting.

The operators read the ``doc_id`` and ``text`` columns, plus any others they document. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
