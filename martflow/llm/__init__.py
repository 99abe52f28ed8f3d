"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame with ``doc_id`` (bigint) and ``text`` columns, reads each text in
full, and allows nulls and duplicates in both. ``jobs`` runs the operators on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
