"""Preparation of text corpora for training language models: filtering, deduplication, tokenisation and storage.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators pass all other columns through, whatever
their names; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
