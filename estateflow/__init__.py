"""Spark jobs that load scraped property-listing pages into a store and run market analytics on them."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in tasks by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
