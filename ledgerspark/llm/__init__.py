"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. All operators handle edge
cases consistently: rows with a null id are ignored, rows with the same id are deduplicated (see
``corpus.deduplicate_by_id``), other columns are ignored or passed through regardless of their
names, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
