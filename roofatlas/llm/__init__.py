"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and one
function of (spark, folder of tables) that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Python code of this package travels with the job, so that workers need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
