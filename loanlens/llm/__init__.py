"""Corpus preprocessing for language-model training: filtering, deduplication, tokenization and vector search.

Nothing else in the library imports this package. Its executor-side code is pickled by value into task closures,
so executors need the third-party dependencies but do not need the library installed. Within the library, that
code may therefore only reference this package and ``loanlens.kernels``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
