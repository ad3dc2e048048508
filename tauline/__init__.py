"""Linear quantile regression on Spark, from raw export files to saved and monitored models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy routines that run inside tasks by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
