"""Prepare text corpora for language-model training: filtering, deduplication, redaction and mixing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
