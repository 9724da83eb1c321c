"""Operators for preparing language-model training text with Spark."""

import sys

from pyspark import cloudpickle

# Tasks get the code of these modules with the job, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
