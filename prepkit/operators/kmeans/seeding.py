"""Centroid initialization for k-means.

As in k-means||, Spark samples weighted candidates, more for a larger k, and initial centroids are
chosen from them. The candidates form a coreset (Bachem, Lucic and Krause, 2018), on which each
initialization is refined cheaply before being compared with the others on all rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least, lit

from prepkit.functions.columns import with_optimizer_barrier, measure, array_lookup
from prepkit.functions.draws import random_uniform
from prepkit.functions.kernels import find_nearest_centroids
from prepkit.operators.kmeans.model import KMeansFit, KMeansModel

CANDIDATES = 3_000
CANDIDATES_PER_CLUSTER = 100
_MAX_STEPS = 100
# Relative inertia tolerances: every initialization is refined to coarse, then the best to fine.
_COARSE_TOLERANCE = 1e-3
_FINE_TOLERANCE = 1e-7


@dataclass(frozen=True, eq=False)
class Candidates:
    """A weighted sample of points, with one row of ``points`` per feature."""

    features: Sequence[str]
    points: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        reference_fit: KMeansFit,
        k: int,
        seed: int,
    ) -> "Candidates":
        """Sample candidates for up to ``k`` clusters by importance sampling.

        Half are drawn evenly across the clusters of ``reference_fit``, which keeps existing small
        clusters represented. The other half are drawn in proportion to squared distance, which
        captures the few distant rows that may need their own cluster.
        """
        features = reference_fit.model.features
        sample_size = CANDIDATES + CANDIDATES_PER_CLUSTER * k
        sample_df = df.select(
            random_uniform(keys, seed, "kmeans").alias("draw"),
            with_optimizer_barrier(
                least(_importance_weight(reference_fit) * sample_size, lit(1.0))
            ).alias("chance"),
            *(measure(name).alias(f"x{i}") for i, name in enumerate(features)),
        ).where("draw < chance")
        _, probabilities, *points = (
            column.to_numpy() for column in sample_df.toArrow().sort_by("draw")
        )
        return cls(features, np.array(points), 1 / probabilities)

    def propose(
        self, k: int, num_starts: int, seed: int
    ) -> list[tuple[KMeansModel, float]]:
        """Return the distinct models from several k-means++ runs, each with its estimated inertia.

        Models have fewer than ``k`` centroids if there are fewer distinct candidates.
        """
        points = self.points
        rng = np.random.default_rng([seed, k])
        runs = dict(
            self._improve(points, self._spread(points, k, rng), _COARSE_TOLERANCE)
            for _ in range(num_starts)
        )
        runs.update([self._improve(points, runs.pop(min(runs)), _FINE_TOLERANCE)])
        features = tuple(self.features)
        return [
            (KMeansModel(features, centroids), inertia)
            for inertia, centroids in runs.items()
        ]

    def _spread(
        self, points: np.ndarray, k: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
        centroid_indices = []
        cost = np.inf
        sampling_weights = self.weights
        while len(centroid_indices) < k and sampling_weights.any():
            num_trials = 2 + int(math.log(k)) if centroid_indices else 1
            trial_indices = rng.choice(
                len(sampling_weights),
                num_trials,
                p=sampling_weights / sampling_weights.sum(),
            )
            squared_distances = np.square(
                points[:, None, :] - points[:, trial_indices, None]
            ).sum(axis=0)
            trial_costs = np.minimum(cost, squared_distances * self.weights)
            best_trial = trial_costs.sum(axis=1).argmin()
            centroid_indices.append(trial_indices[best_trial])
            cost = sampling_weights = trial_costs[best_trial]
        return points[:, centroid_indices].T

    def _improve(
        self, points: np.ndarray, centroids: np.ndarray, tolerance: float
    ) -> tuple[float, np.ndarray]:
        inertia = math.inf
        for _ in range(_MAX_STEPS):
            labels, distances = find_nearest_centroids(points, centroids)
            previous_inertia = inertia
            inertia = float((distances * self.weights).sum())
            if previous_inertia - inertia <= tolerance * inertia:
                break
            cluster_weights = np.bincount(labels, self.weights, len(centroids))
            totals = [
                np.bincount(labels, coords * self.weights, len(centroids))
                for coords in points
            ]
            centroids = np.divide(
                totals,
                cluster_weights,
                out=centroids.T.copy(),
                where=cluster_weights > 0,
            ).T
        return inertia, centroids


def _importance_weight(fit: KMeansFit) -> Column:
    """Return each row's importance sampling weight under ``fit``; the weights sum to about 1."""
    size_weights = (1 / np.maximum(fit.sizes, 1) / len(fit.sizes)).tolist()
    cluster_term = (
        array_lookup(size_weights, fit.model.cluster(), "double")
        if len(size_weights) > 1
        else size_weights[0]
    )
    return (cluster_term + fit.model.squared_distance() / fit.inertia) / 2
