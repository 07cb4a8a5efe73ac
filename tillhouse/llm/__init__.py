"""Operators that prepare a text corpus for training language models.

All operators take DataFrames and follow these conventions unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Each input row is a separate document, even if its id is null or the row is an exact duplicate.
* Empty input produces an empty result with the normal output schema.
* Extra input columns may have any name. A column with the same name as an output column is overwritten.
* Intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
