"""Preparation of text corpora for training language models: scoring, cleaning, deduplication and mixing.

The functions that run in Python on the executors are sent along with each job, so that the package need not be
installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
