"""Corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Its Arrow functions are pickled by value,
so only the third-party dependencies need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
