"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface, and a job
function of ``(spark, folder)`` that applies it to a whole table.  Operators
read the columns they name and ignore all others, so extra columns never
clash with theirs.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
