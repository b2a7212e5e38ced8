"""Co-clustering of large sparse matrices and bipartite graphs on PySpark."""

import sys

from pyspark import cloudpickle

from warpweft.clustering.estimator import CoClusteringModel, ModularityCoClustering
from warpweft.clustering.model import CoClustering, fit
from warpweft.clustering.settings import FitSettings, Method
from warpweft.matrix import SparseMatrix
from warpweft.operators.graph import Graph

__all__ = [
    "CoClustering",
    "CoClusteringModel",
    "FitSettings",
    "Graph",
    "Method",
    "ModularityCoClustering",
    "SparseMatrix",
    "fit",
]

# Serialize task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
