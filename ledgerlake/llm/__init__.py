"""Operators that turn a raw text corpus into training data.

Python code of this package runs inside Spark tasks. It is pickled by value,
so executors need the libraries it imports but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
