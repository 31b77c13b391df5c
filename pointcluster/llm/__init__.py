"""Operators for preparing language-model training text.

Every operator takes a DataFrame and returns one; ``plans`` holds the ready-made
jobs over the ``documents``, ``embeddings`` and ``benchmark`` tables. Code that
runs inside tasks travels with the job, so executors need only Python, NumPy and
PyArrow (and, for tokenizing, the tokenizer's own library).
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
