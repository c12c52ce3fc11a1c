"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of documents or web pages and
the job ``(spark, folder) -> DataFrame`` that applies it to the tables
``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
