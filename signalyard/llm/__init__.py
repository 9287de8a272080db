"""Prepare training data for language models: filter, deduplicate, mix, format and pack it."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
