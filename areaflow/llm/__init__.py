"""Preparing text corpora for language-model training: deduplication, filters, search,
extraction, mixing and tokenizing, each a Spark job over tables of documents.

The package is sent to the Python workers by value, so executors need numpy, pandas and
PyArrow but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
