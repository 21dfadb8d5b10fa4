"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one output row, including duplicate rows and rows with a null ``doc_id``;
* extra input columns are ignored regardless of name, and filters pass them through unchanged;
* empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
