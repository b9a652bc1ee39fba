"""Text corpus preparation for language-model training: filtering, deduplication, scanning, scoring and packing.

Operators take a DataFrame with ``doc_id`` (BIGINT) and ``text`` columns. Unless documented otherwise:

- other columns are ignored regardless of name, and the ``drop_*`` filters pass them through unchanged;
- a null text is treated as an empty string, and a null ``doc_id`` is preserved and sorts last;
- each input row produces one output row, so duplicate rows get identical results and empty input gives empty output;
- texts are processed in full and never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
