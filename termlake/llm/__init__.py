"""Operators that turn a corpus of documents and embeddings into training data for language models.

Documents have an integer ``doc_id`` and a ``text``. Vectors have an integer ``vec_id`` and an ``embedding``.
Operators that return their input columns pass extra columns through unchanged, regardless of name, as long
as Arrow supports their types. An input column with the same name as an output column is overwritten.

Nothing else in termlake depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
