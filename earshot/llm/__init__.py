"""Operators that turn a raw text corpus into training data. Not used by the rest of Earshot."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Earshot installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
