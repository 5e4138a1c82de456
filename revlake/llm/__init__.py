"""Operators that prepare text corpora for language-model training.

Python steps of this package travel to the executors by value, so a cluster
needs no installation of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
