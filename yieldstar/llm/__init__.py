"""Training-data operators: text deduplication, filtering, scanning, mixing, encoding and vector search."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
