"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Python workers receive these functions with their tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
