"""Corpus preparation for language-model training: filtering, deduplication, tokenization, layout.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text``. They read only the columns named
in their docstrings, so extra columns are safe regardless of their names. A *word* is a run of
characters other than ASCII whitespace unless an operator specifies otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
