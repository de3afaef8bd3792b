"""Operators that turn raw text collections into training data for language models.

Task code of this package travels to the Python workers by value, so executors need
numpy, pyarrow and (for token files and packing) tokenizers, but no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
