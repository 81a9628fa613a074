"""Transformations that prepare a text corpus for language model training.

They read the ``doc_id`` and ``text`` columns, plus ``lang``, ``source``, ``path`` or ``url`` where documented.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, PyArrow, regex and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
