"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and the job of ``(spark,
folder)`` that applies it to a table of a data folder.  Functions that run
in Spark's Python workers are shipped with the job, so the workers need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
