"""Text preprocessing operators for language model training.

A documents DataFrame has an integer `doc_id` column and a `text` column. Operators read only the columns listed in
their docstrings, so extra columns never interfere, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
