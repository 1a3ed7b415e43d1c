"""Preparation of text corpora for training language models.

Every module holds one operator with a general interface on DataFrames, and a
thin query of ``(spark, folder)`` that applies it to the tables of a folder.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent by value, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
