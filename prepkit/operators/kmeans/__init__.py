"""Euclidean k-means.

MLlib's ``KMeans`` fits one model per run from a single, partition-dependent initialization, and
does not accept initial centroids. These operators fit a sweep of models in shared scans, keep the
best of many initializations, and produce the same clusters regardless of file layout.
"""

from prepkit.operators.kmeans.fitting import (
    fit_from_labels,
    fit_kmeans,
    fit_kmeans_sweep,
)
from prepkit.operators.kmeans.model import (
    KMeansFit,
    KMeansModel,
    assign_each,
    elbow_table,
)
from prepkit.operators.kmeans.selection import rank_feature_pairs

__all__ = [
    "KMeansFit",
    "KMeansModel",
    "assign_each",
    "elbow_table",
    "fit_from_labels",
    "fit_kmeans",
    "fit_kmeans_sweep",
    "rank_feature_pairs",
]
