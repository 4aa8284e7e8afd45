"""Text preprocessing for language model training: scanning, filtering, deduplication, tokenization and sharding.

A *documents* DataFrame has the columns `doc_id` (integer) and `text`, plus any extra columns. Operators that return
documents preserve the extra columns, unless an output column of the same name overwrites one. Operators that
return findings ignore them. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
