"""Operators that prepare text, vectors and dialogues for training language models."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so these operators also run on executors without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
