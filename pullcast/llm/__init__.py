"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and storage.

Spark handles partitioning, aggregation and joins. Within a task, NumPy and Arrow process blocks of a few megabytes,
so task memory scales with the longest single text rather than with the size of the corpus.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
