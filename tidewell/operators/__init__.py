"""DataFrame operators that keep partitions balanced under key skew."""

from pyspark import cloudpickle

from tidewell.operators import kernels

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)
