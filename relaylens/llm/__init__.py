"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Nothing else in relaylens imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
