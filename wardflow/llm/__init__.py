"""Operators that turn a raw text corpus into training data for language models.

Text operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``.
Each selects its input columns first, so extra columns never collide with its intermediate ones.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
