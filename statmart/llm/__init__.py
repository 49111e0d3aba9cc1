"""Training-data operators: from raw web text to packed, deduplicated sequences.

Functions that run on executors are sent by value, so a cluster needs only Spark, pyarrow
and numpy on its workers, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
