"""Operations that prepare text corpora for training language models.

Functions that run in Spark's Python workers are sent there by value: the workers need the libraries that this package
uses (numpy, pyarrow, xxhash, tokenizers), but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
