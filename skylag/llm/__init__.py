"""Text corpus preparation for language-model training: extraction, filtering, deduplication, shuffling and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle worker functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
