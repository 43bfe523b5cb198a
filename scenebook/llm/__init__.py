"""Operators that turn raw text into training data for language models.

Operators take DataFrames with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Each input row produces one output row. Other columns pass through, but output columns overwrite any of the same name.
- A null text is treated as empty. A null `doc_id` is a valid id and sorts first.
- Rows with the same `doc_id` and `text` are treated as one document, and each row receives that document's result.
- Texts are processed whole. A task holds a few megabytes of text in memory at a time, or one document if it is larger.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
