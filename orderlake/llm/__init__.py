"""Preparation of text and vector data for training language models.

Each module holds one operator with a general interface on DataFrames, and a thin job
``(spark, source_dir) -> DataFrame`` that applies it to a whole source table.
"""

import sys

from pyspark import cloudpickle

# The functions of this package travel to the executors with their tasks, so that a cluster needs
# only the public libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
