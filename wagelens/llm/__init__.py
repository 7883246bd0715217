"""Corpus preparation for language-model training: filtering, deduplication, mixing and encoding.

Operators read ``doc_id`` and ``text`` and ignore columns they do not reference. Empty inputs
produce empty results. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
