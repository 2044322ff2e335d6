"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenising and writing shards.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as replacement characters. Text is never truncated.
- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Extra input columns never affect an operator. When they are passed through, an output column overwrites any
  input column of the same name.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
