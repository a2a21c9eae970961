"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and search.

Unless documented otherwise, operators read `doc_id` and `text` (or `vec_id` and `embedding`) and ignore
all other columns, regardless of name. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
