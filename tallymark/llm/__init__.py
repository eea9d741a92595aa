"""Prepare text and embeddings as training data for language models.

The rest of the library does not depend on this subpackage or its dependencies.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task, so executors need its dependencies but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
