"""LLM training data preparation: text extraction, filtering, deduplication, decontamination and mixing.

Each operator reads only the columns listed in its docstring, so additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
