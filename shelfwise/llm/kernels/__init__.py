"""NumPy and Arrow steps that run inside tasks, on a few megabytes of text at a time."""

import sys

from pyspark import cloudpickle

# The steps travel with their tasks, so executors need their libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
