"""Text preprocessing for language-model training: counting, deduplicating, filtering, mixing and archiving documents.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* rows with a null or duplicate ``doc_id`` are kept as separate rows;
* empty input produces an empty result with the usual schema;
* other columns pass through unchanged, except that an output column replaces an input column of the same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
