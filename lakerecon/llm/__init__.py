"""Operators that turn raw text into training data: filtering, deduplication, redaction, mixing.

Each operator takes DataFrames and reads only the columns it specifies, so extra columns never cause
name collisions. Unless documented otherwise, null text is treated as empty, empty input produces an
empty result, and offsets are end-exclusive and measured in code points.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
