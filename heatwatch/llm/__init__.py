"""Preparing text corpora for language-model training: cleaning, scoring, mixing and encoding.

Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
