"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with ``doc_id`` and ``text`` columns. `corpus` defines their
shared handling of nulls and duplicates, and `queries` applies each operator to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
