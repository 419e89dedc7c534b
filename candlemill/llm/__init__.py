"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenisation and sharding.

Nothing else in the library imports this package. Functions that run on executors are pickled by value, so the library
need not be installed there. Those functions must therefore not depend on library code outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
