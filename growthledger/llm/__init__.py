"""Operators that turn a raw text corpus into training data for language models.

They take and return DataFrames with the columns ``doc_id``, ``text``, ``lang`` and ``source``, or
the subset that each one needs. These rules apply unless an operator documents otherwise:

* Each input row produces one output row, so empty input gives empty output. Duplicate rows and
  rows with a null or duplicate id are preserved.
* Null text is treated as an empty string, and texts are never truncated.
* Other columns pass through, unless overwritten by an output column of the same name. Names that
  start with an underscore are reserved for temporary columns, which are dropped.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
