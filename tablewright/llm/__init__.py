"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and tokenizers installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
