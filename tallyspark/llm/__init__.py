"""Corpus preparation for language-model training.

Every module holds one operator that takes and returns DataFrames; ``queries`` applies each of
them to a whole folder of tables. The Python functions that run inside Spark tasks travel to the
workers by value, so the workers need numpy and friends but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
