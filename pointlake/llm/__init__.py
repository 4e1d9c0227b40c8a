"""Operators that prepare text and vectors for training language models.

Each module holds one operator as a DataFrame or Column function; ``queries``
applies them to the ``documents`` and ``embeddings`` tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
