"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as empty, and a null ``doc_id`` is passed through like any other value;
* each input row yields one output row, so duplicates are kept and empty input gives empty output;
* extra columns are ignored or passed through unchanged, regardless of their names;
* documents are read in full, and task memory scales only with the longest document.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
