"""Point-of-sale ingest and retail analytics on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's code by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
