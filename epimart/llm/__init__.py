"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

A *documents* table has an integer doc_id and a text column; some operators also need lang or source.
Unless otherwise noted, a *word* is a sequence of characters delimited by ASCII whitespace,
positions are zero-based word offsets, and span ends are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
