"""Prepare text corpora for language models: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
