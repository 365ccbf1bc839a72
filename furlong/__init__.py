"""PySpark jobs that load, clean, audit and analyse racing results."""

import sys

from pyspark import cloudpickle

from furlong.period import Period
from furlong.sources.store import Store

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Period", "Store"]
