"""Operators for preparing text corpora and chats as language-model training data.

Their functions travel to executors with the job, so executors need numpy and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

from landfall.sources import archives, files

for module in (sys.modules[__name__], archives, files):
    cloudpickle.register_pickle_by_value(module)
