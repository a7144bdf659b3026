"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Ids are integers. An operator that adds columns preserves all input
rows and other columns, overwriting any input column of the same name. Empty input yields an empty result with
the usual schema. Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
