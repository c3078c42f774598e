"""Text corpus preparation for language-model training: filtering, deduplication, search, mixing and packing.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each task, so
executors need only numpy, Arrow, xxhash and tokenizers installed, not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
