"""Prepare text and embeddings as training data for language models.

Documents are rows with an integer `doc_id` and a `text`; vectors are rows with an integer `vec_id`
and an `embedding`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it is shipped with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
