"""Text corpus preprocessing for language model training: cleaning, scoring, mixing and encoding.

Operators take *documents*, a DataFrame with at least ``doc_id`` (long) and ``text``. Unless
documented otherwise, an operator returns one row per input row and preserves all input columns.
Output columns overwrite input columns of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
