"""NumPy steps that run inside tasks, each on one block whose size the calling operator bounds."""

import sys

from pyspark import cloudpickle

# The steps travel with their tasks, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
