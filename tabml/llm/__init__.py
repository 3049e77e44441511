"""Training data preparation for language models: extraction, filtering, deduplication, tokenisation and archive I/O.

Nothing else in the library depends on this package. Its functions are pickled by value, so executors need only the
third-party dependencies and do not need `tabml` installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
