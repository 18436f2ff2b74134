"""Operators that turn a table of documents into training data for language models.

Every operator reads ``doc_id`` (an integer) and ``text``. Rows are never merged: duplicate rows and rows with
a duplicate or null ``doc_id`` count as separate documents. When IDs are compared, nulls sort last.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
