"""Operators that turn raw documents, web pages and embeddings into language-model training data.

Text operators return their input with result columns added, replacing any column of the same
name. Operators that compare rows with each other return ids and results only.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
