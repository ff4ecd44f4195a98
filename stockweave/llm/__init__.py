"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``; other columns are ignored or
passed through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
