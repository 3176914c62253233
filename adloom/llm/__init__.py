"""Corpus preprocessing for language model training: filter, deduplicate, scan, tokenize, pack.

Every operator takes a DataFrame with an integer `doc_id` and a string `text` column and follows
these conventions:

- Null text is treated as an empty string, and a null `doc_id` is treated as a regular id.
- Each row is one document. Ids need not be unique, and duplicate rows are duplicate documents.
- Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
- Empty input produces an empty result with the usual output schema.
- Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
