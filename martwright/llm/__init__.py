"""LLM training data preparation: text extraction, filtering, deduplication, redaction, tokenization and sharding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party dependencies, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
