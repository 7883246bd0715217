"""Models trained on posting descriptions.

MLlib is used for training wherever possible. The exceptions are regression trees, where it would
densify the wide sparse features; the neural regressor, which it lacks; and least squares and
k-means over very large vocabularies, where it would collect the whole model on every iteration.
These run small NumPy kernels on each partition and leave the shuffling to Spark.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
