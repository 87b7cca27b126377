"""Brute-force reference implementation of k-means for tests."""

import numpy as np


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(n_points, n_centroids)``."""
    return np.square(points[:, None, :] - centroids).sum(axis=2)


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the labels and centroids."""
    labels = None
    while not np.array_equal(
        labels, labels := squared_distances(points, centroids).argmin(axis=1)
    ):
        members = [points[labels == cluster] for cluster in range(len(centroids))]
        centroids = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(members, centroids)]
        )
    return labels, centroids


def find_lowest_inertia(points: np.ndarray, k: int, starts: int = 30) -> float:
    """Return the lowest inertia over ``starts`` k-means++ initializations on all points."""
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(starts):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        min_inertia = min(
            min_inertia,
            squared_distances(points, run_lloyd(points, centroids)[1])
            .min(axis=1)
            .sum(),
        )
    return min_inertia


def assert_good_clustering(
    points: np.ndarray,
    labels: np.ndarray,
    centroids: np.ndarray | None = None,
    starts: int = 30,
) -> None:
    """Assert that the inertia is at most 3% above the best reference run.

    If ``centroids`` are given, they must be sorted and close to the cluster means, and each point
    must be labeled with its nearest centroid.
    """
    points, labels = np.asarray(points, dtype=float), np.asarray(labels, dtype=int)
    means = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    if centroids is None:
        centroids = means
    else:
        assert centroids.tolist() == sorted(centroids.tolist())
        np.testing.assert_array_equal(
            labels, squared_distances(points, centroids).argmin(axis=1)
        )
        assert (
            np.abs(means - centroids) <= 0.005 * np.ptp(points, axis=0) + 1e-12
        ).all()
    inertia = np.square(points - centroids[labels]).sum()
    assert inertia <= 1.03 * find_lowest_inertia(points, len(centroids), starts)
