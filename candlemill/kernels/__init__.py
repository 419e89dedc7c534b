"""Python kernels that run on executors: file access, HTML parsing, pairwise correlation and gradient descent.

These modules are pickled by value with the tasks that use them, so the library need not be installed on executors.
They must therefore not import anything else from the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
