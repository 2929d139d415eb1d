"""Operators that turn raw documents into training data for language models.

Their Python functions travel with the tasks, so executors need numpy, pandas,
pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
