"""Operators that turn a corpus of documents into pre-training data.

A documents DataFrame has an integer `doc_id` and a `text` column; some operators also read `lang` or
`source`. A word is a maximal run of characters other than space and U+0009 to U+000D, and null text
is treated as empty. Operators that add columns overwrite input columns of the same name and pass
all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
