"""Text corpus preparation for language-model training: filtering, deduplication, redaction and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Those that *add* columns
overwrite any existing column of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
