"""Label initialization by k-means on the columns of the modularity matrix."""

from warpweft.clustering.kmeans.lloyd import KMeansRuns, kmeans_col_labels, kmeans_runs

__all__ = ["KMeansRuns", "kmeans_col_labels", "kmeans_runs"]
