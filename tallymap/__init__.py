"""Election results by polling place, from raw tally files to map layers, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so the package does not
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
