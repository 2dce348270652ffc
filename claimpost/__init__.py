"""Spark jobs that turn auto-insurance claims into acknowledgment and denial letters."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
