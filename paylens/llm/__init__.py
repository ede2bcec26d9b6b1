"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable,
duplicate rows are allowed, and other columns may have any name. Operators with an ``output``
argument add a struct column of that name to the corpus, replacing it if it already exists.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
