"""Distributed training, scoring, comparison and tuning of regression models."""

import sys

from pyspark import cloudpickle

# Pickle the small amount of task-side NumPy code by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
