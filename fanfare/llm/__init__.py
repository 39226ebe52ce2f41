"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id`, a `text` and, for some operators, a `source`
column. Additional columns may have any name: reporting operators ignore them, and filtering
operators pass them through unchanged. An empty corpus produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
