"""Text corpus preprocessing for language model training.

The operators take document DataFrames with the columns `doc_id` (an integer) and `text`; some also
read `lang` and `source`. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
