"""Operators that turn a document corpus into training data for language models.

Unless documented otherwise, operators take DataFrames with `doc_id` and `text` and ignore other columns, so extra
columns can have any name. Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, texts are never
truncated, and empty input produces empty output. Nothing else in the library imports this package. See
README.md in this directory for a description of each operator.
"""

from pyspark import cloudpickle

import meterflow

# Pickle the library by value so executors need only its dependencies installed, not meterflow itself.
cloudpickle.register_pickle_by_value(meterflow)
