"""Market-tick analytics on Spark: ingestion, volatility, forecasts, data marts and quality checks."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
