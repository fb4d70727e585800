"""Histogram-based gradient-boosted trees, with histograms aggregated by Spark over cached row blocks.

Loss functions, thresholds, random sampling and split criteria match Spark ML, and the result is a Spark ML model.
Spark ML's trainer traverses a chain of objects per row, level and tree; here tasks are vectorized over columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
