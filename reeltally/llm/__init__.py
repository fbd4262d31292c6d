"""Operators that turn a corpus of text documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
