"""shelfmark: library-metadata jobs on Spark.

Harvest OAI-PMH Dublin Core records, fetch and extract research-guide pages,
load MARCXML catalogue exports, prepare their text, fit topic models, label
records with their strongest topics and export them to Parquet or a search
index. Every job is a function of a ``SparkSession`` and DataFrames.
"""

__version__ = "0.1.0"

import sys as _sys

# Ship the Python helpers to the workers by value, so a job runs even where
# the package is installed on the driver only.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
