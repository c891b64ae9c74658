"""Operators that prepare text for language-model training.

Task code of this package travels with each task, so executors need pyspark,
numpy, pyarrow and tokenizers but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
