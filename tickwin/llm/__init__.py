"""Text corpus preprocessing for LLM training: filtering, deduplication and tokenization.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each job, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
