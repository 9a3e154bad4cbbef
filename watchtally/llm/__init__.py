"""Prepare text corpora for language model training: filter, deduplicate, mix, shard and tokenize.

The operators take documents, which are rows with an integer ``doc_id`` and a ``text``. Rows that match on
both columns are duplicates of one document; a null id is treated as a regular value. Nothing else in the
library imports this package.
"""

from pyspark import cloudpickle

from watchtally.llm import kernels

# Pickle the kernels by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(kernels)
