"""Text corpus preparation for model training: scanning, filtering, deduplication, mixing and tokenisation."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
