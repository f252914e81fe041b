"""Preparing text corpora for training: filters, deduplication, redaction and tokens.

Each module holds one operator over DataFrames and a job of ``(spark, tables_dir)``
that runs it over a whole table.  Functions that run in Python workers are
shipped with the job, so workers need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
