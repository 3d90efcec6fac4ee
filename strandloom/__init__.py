"""Index, link, align and assemble DNA sequencing reads with Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run on executors are serialized with each task, and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
