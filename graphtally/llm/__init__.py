"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so executors need NumPy,
Arrow and tokenizers, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
