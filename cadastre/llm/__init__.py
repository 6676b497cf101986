"""Preparation of text corpora for training language models.

Nothing else in the library depends on this subpackage. See :mod:`cadastre.llm.documents` for the
input contract shared by all of its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
