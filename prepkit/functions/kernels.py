"""NumPy kernels that run on executors and reduce their input to mergeable partial aggregates."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLUSTER_TOTALS_SCHEMA = """
    model int, cluster int, feature int,
    size bigint, newcomers bigint, inertia double, total double"""
PAIRWISE_MOMENTS_SCHEMA = """
    a int, b int, n bigint, products double,
    mean_a double, squares_a double, min_a double, max_a double,
    mean_b double, squares_b double, min_b double, max_b double"""
RESAMPLED_TOTALS_SCHEMA = (
    "sizes array<double>, totals array<double>, low double, high double"
)
_VALUES_PER_CHUNK = 128


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of doubles to a matrix with one row per column and nulls as NaN."""
    return np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns])


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it.

    Ties go to the first centroid. ``points`` has one row per feature and ``centroids`` has one row
    per centroid.
    """
    labels = np.zeros(points.shape[1], dtype=np.intp)
    min_distances = np.full(points.shape[1], np.inf)
    for index, centroid in enumerate(centroids):
        distances = np.square(points - centroid[:, None]).sum(axis=0)
        np.putmask(labels, distances < min_distances, index)
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def make_cluster_assigner(centroids: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps a batch of structs of doubles to nearest-centroid indices.

    The index is null for a struct with any null field.
    """

    def nearest_centroid(rows: pa.Array) -> pa.Array:
        labels, distances = find_nearest_centroids(
            _batch_to_matrix(pa.RecordBatch.from_struct_array(rows)), centroids
        )
        return pa.array(labels, pa.int32(), mask=np.isnan(distances))

    return nearest_centroid


def cluster_totals(
    batches: Iterable[pa.RecordBatch],
    models: Sequence[tuple[list[int], np.ndarray, np.ndarray | None]],
) -> Iterator[pa.RecordBatch]:
    """Compute the count, inertia and sum of a partition's points per model, cluster and feature.

    Each model is a tuple of feature column indices, centroids and optional previous centroids.
    If previous centroids are given, ``newcomers`` counts points reassigned from another cluster.
    """
    sums = [
        np.zeros((3 + len(features), len(centroids)))
        for features, centroids, _ in models
    ]
    for batch in batches:
        columns = _batch_to_matrix(batch)
        for model_sums, (features, centroids, prev_centroids) in zip(sums, models):
            points = columns[features]
            labels, distances = find_nearest_centroids(points, centroids)
            is_reassigned = labels != (
                labels
                if prev_centroids is None
                else find_nearest_centroids(points, prev_centroids)[0]
            )
            for row, weights in zip(
                model_sums, [None, is_reassigned, distances, *points]
            ):
                row += np.bincount(labels, weights, len(centroids))
    for model, (size, n_reassigned, inertia, *totals) in enumerate(sums):
        feature, cluster = np.indices(np.shape(totals), dtype=np.int32).reshape(2, -1)
        yield pa.record_batch(
            {
                "model": np.full_like(cluster, model),
                "cluster": cluster,
                "feature": feature,
                "size": size[cluster].astype(np.int64),
                "newcomers": n_reassigned[cluster].astype(np.int64),
                "inertia": inertia[cluster],
                "total": np.ravel(totals),
            }
        )


def pairwise_moments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's central moments for each column pair, over pairwise-complete rows.

    The input has ``width`` value columns followed by a weight column. Entry ``[a, b]`` of each
    matrix describes column ``a`` over the rows where ``b`` is also non-null. Batches are merged
    with the parallel algorithm of Chan, Golub and LeVeque (1979).
    """
    n, mean, squares, products = np.zeros((4, width, width))
    low, high = np.full((2, width, width), np.nan)
    for batch in batches:
        columns, (weights,) = np.split(_batch_to_matrix(batch), [width])
        batch_n, batch_mean, batch_squares, batch_products = np.zeros((4, width, width))
        for b, has_b in enumerate(~np.isnan(columns)):
            values = columns.compress(has_b, axis=1)
            low[:, b] = np.fmin(
                low[:, b], np.fmin.reduce(values, axis=1, initial=np.nan)
            )
            high[:, b] = np.fmax(
                high[:, b], np.fmax.reduce(values, axis=1, initial=np.nan)
            )
            missing = np.isnan(values)
            np.putmask(values, missing, 0.0)
            counts = ~missing * weights[has_b]
            batch_n[:, b] = counts.sum(axis=1)
            batch_mean[:, b] = np.einsum("ij,ij->i", values, counts) / np.maximum(
                batch_n[:, b], 1
            )
            centred = values - batch_mean[:, [b]]
            weighted = centred * counts
            batch_squares[:, b] = np.einsum("ij,ij->i", weighted, centred)
            batch_products[:, b] = np.einsum("ij,j->i", weighted, centred[b])
        delta = batch_mean - mean
        batch_fraction = batch_n / np.maximum(n + batch_n, 1)
        squares += batch_squares + n * batch_fraction * delta * delta
        products += batch_products + n * batch_fraction * delta * delta.T
        mean += batch_fraction * delta
        n += batch_n
    a, b = np.array(np.nonzero(n), dtype=np.int32)
    moments = {
        "a": a,
        "b": b,
        "n": n[a, b].astype(np.int64),
        "products": products[a, b],
    }
    for side, indices in (("a", (a, b)), ("b", (b, a))):
        for name, matrix in (
            ("mean", mean),
            ("squares", squares),
            ("min", low),
            ("max", high),
        ):
            moments[f"{name}_{side}"] = matrix[indices]
    yield pa.record_batch(moments)


def resampled_totals(
    batches: Iterable[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Compute Poisson bootstrap counts and sums for each run of consecutive rows in one group.

    Element 0 of ``sizes`` and ``totals`` is the original sample, followed by one per resample. Each
    ``value`` is drawn a Poisson number of times with mean ``weight``. The counts are seeded only by
    the row's ``draw`` column, so they do not depend on which task processes the row.
    """
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
    inverse_cdf = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    increments = (
        np.arange(math.ceil(resamples / 4), dtype=np.uint64) * 0x9E3779B97F4A7C15
    )

    def sample_counts(seeds: np.ndarray, weights: np.ndarray) -> np.ndarray:
        # Each row seeds a SplitMix64 stream, and every 16 bits of output yield one count.
        bits = seeds[:, None] + increments
        bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
        bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
        counts = inverse_cdf.take((bits ^ (bits >> 31)).view(np.uint16))[
            :, :resamples
        ].astype(float)
        for row in np.flatnonzero(weights != 1):
            counts[row] = np.random.default_rng(seeds[row]).poisson(
                weights[row], resamples
            )
        return counts

    for batch in batches:
        names = "group_id", "value", "weight", "draw"
        groups, values, weights, seeds = (batch[name].to_numpy() for name in names)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(groups)) + 1, len(groups)]
        ):
            sums = np.zeros((2, 1 + resamples))
            for chunk_start in range(start, end, _VALUES_PER_CHUNK):
                chunk = slice(chunk_start, min(chunk_start + _VALUES_PER_CHUNK, end))
                terms = np.array([np.ones_like(values[chunk]), values[chunk]])
                sums[:, 0] += terms @ weights[chunk]
                sums[:, 1:] += terms @ sample_counts(
                    seeds[chunk].view(np.uint64), weights[chunk]
                )
            value_range = {
                "low": [values[start:end].min()],
                "high": [values[start:end].max()],
            }
            stats = {"sizes": [sums[0]], "totals": [sums[1]], **value_range}
            yield pa.record_batch({"group": batch["group"][start : start + 1], **stats})
