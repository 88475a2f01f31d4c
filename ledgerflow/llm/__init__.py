"""Operators that prepare text, pages and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Executors may have no installed copy of the package: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
