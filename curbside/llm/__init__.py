"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and tokenisation.

Nothing else in the library imports this package. Its operators select only the columns they need, so
extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
