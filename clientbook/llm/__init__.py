"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and encoding.

The rest of the library does not depend on this package. See README.md in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so their code ships with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
