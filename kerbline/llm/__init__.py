"""Text preprocessing for LLM training: filtering, deduplication, encoding and archiving.

Document operators read only the ``doc_id`` and ``text`` columns, so input columns never collide
with the columns that an operator creates.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
