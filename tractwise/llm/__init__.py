"""Operators that prepare a text corpus for training language models.

Embedding operators are documented in :mod:`tractwise.llm.vectors`. The others take a DataFrame with ``doc_id`` (an
integer) and ``text``, and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null ``doc_id`` is allowed and sorts last.
- Rows with the same ``doc_id`` but different text are distinct documents, ordered by a hash of their text.
- Duplicate rows each produce an output row. Empty input produces an empty result with the usual schema.
- Other columns are ignored, so their names cannot collide with an operator's intermediate or output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
