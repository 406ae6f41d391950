"""Operators for preparing language-model training text.

Each module holds one operator on DataFrames; :mod:`tardy.llm.jobs` applies them to a folder
of tables. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so only the libraries they use
# must be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
