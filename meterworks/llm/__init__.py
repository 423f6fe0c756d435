"""Operators that turn web pages and documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator:

- processes text without truncation and treats null text as an empty string;
- returns one output row per input row, including duplicates and null ids, so empty input produces
  empty output;
- passes other columns through, regardless of name. A column that collides with an output column
  is overwritten, except by operators that only filter or rewrite documents: those preserve the
  input columns exactly.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
