"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and follows these
conventions unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, including duplicate rows and rows with null ids.
* Empty input produces an empty result with the usual schema.
* Other columns are never read, so their names cannot collide with output columns. Functions
  that drop documents pass all columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
