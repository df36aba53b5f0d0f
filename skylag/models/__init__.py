"""Training, evaluation, persistence and comparison of regression models."""

import sys

from pyspark import cloudpickle

# Pickle by value so functions run in Python workers ship with their tasks and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
