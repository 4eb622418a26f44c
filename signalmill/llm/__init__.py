"""Operators that prepare text corpora for training language models.

All operators read ``doc_id`` and ``text`` from a document table and handle edge cases consistently:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Rows with a null id are ignored and excluded from all results.
- Other columns are never read, so they cannot cause column name collisions.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and duplicate rows. Intermediate results are stored under
``spark.checkpoint.dir``, so losing an executor only requires rerunning that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
