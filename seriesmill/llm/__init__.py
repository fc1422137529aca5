"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Spark handles all partitioning and shuffling. Within tasks, most operators use NumPy on Arrow buffers in batches of
about 1 MB. Data that is read more than once is materialized to shared scratch storage, so losing an executor only
requires retrying its running tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy, pandas and PyArrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
