"""Spark jobs that ingest wiki change events from a feed through a topic into a lake and a mart."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
