"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in pledgeline imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
