"""Credit risk, fraud, home price and demand models over Spark tables and streams."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy functions used in tasks run on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
