"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise:

- Null text is treated as empty, and texts are never truncated.
- A word is a run of characters other than the space and the ASCII controls from tab to carriage return.
- An operator that adds columns overwrites existing columns of the same name and preserves all others.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
