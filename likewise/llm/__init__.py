"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them, with production parameters, to a folder of tables. Nothing else
in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel to the executors by value, so the
# library needs to be installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
