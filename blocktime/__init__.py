"""Flight punctuality analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the
delay classifiers and ``sources`` the readers and writers. ``plans`` and ``streaming`` combine them
into the batch and streaming jobs that ``python -m blocktime`` runs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so executors only need the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
