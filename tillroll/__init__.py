"""Retail sales cleaning, reporting and prediction on Apache Spark."""

import sys

from pyspark import cloudpickle

# The few Python helpers that run inside tasks are pickled by value, so executors need numpy,
# pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
