"""Nascent-transcription (run-on sequencing) analysis as PySpark DataFrame jobs.

Functions of this package that run inside Python workers (Arrow-batched
model fitting, read placement, row numbering) are shipped to executors by
value, so executors need only PySpark, NumPy and pandas, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
