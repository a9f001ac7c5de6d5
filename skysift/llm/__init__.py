"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
No other columns are read, so extra columns never collide with internal column names.
"""

from pyspark import cloudpickle

import skysift

# Pickle functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(skysift)
