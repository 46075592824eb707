"""Text corpus preparation for language-model training. Not imported by the rest of shelfcast.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They read only
these two columns, so other input columns cannot collide with their internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that shelfcast does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
