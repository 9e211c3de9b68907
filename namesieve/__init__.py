"""Screen the names in news articles against sanctions lists and other watchlists, on Spark."""

import sys

from pyspark import cloudpickle

from namesieve.functions.names import NameRule
from namesieve.settings import Quota, Settings

__all__ = ["NameRule", "Quota", "Settings"]

# Pickle the few functions that run inside tasks by value, so the package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
