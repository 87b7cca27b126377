"""Lloyd's algorithm over all rows of a table.

Each scan runs one iteration for every unconverged model: tasks compute partial sums per cluster,
and only those are shuffled. The input is scanned several times, so materialize it if it is costly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, sqrt

from prepkit.functions import kernels
from prepkit.functions.columns import measure_sql, array_lookup
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.operators.kmeans.model import KMeansFit, KMeansModel
from prepkit.operators.kmeans.seeding import Candidates
from prepkit.operators.means import group_means
from prepkit.operators.missing import complete_cases
from prepkit.workspace import side_by_side

NUM_STARTS = 12
MAX_STEPS = 300
# A model has converged when no centroid would move more than this many standard deviations.
TOLERANCE = 0.01
# Inertia that exceeds its estimate by this factor means the candidate sample missed some rows.
_INERTIA_SLACK = 1.15
_MAX_SAMPLING_ROUNDS = 4

ModelSpec = tuple[Sequence[str], int]


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> KMeansFit:
    """Fit ``k`` clusters to the rows that have all ``features``; see :func:`fit_kmeans_sweep`."""
    return fit_kmeans_sweep(df, [(features, k)], keys, seed)[0]


def fit_kmeans_sweep(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    num_starts: int = NUM_STARTS,
) -> list[KMeansFit]:
    """Fit a model for each ``(features, k)`` to the rows that have those features.

    ``keys`` must uniquely identify a row. Cluster IDs follow the lexicographic order of the
    centroids. A model has fewer than ``k`` clusters only if there are fewer distinct points.
    """
    if any(k < 1 for _, k in specs):
        raise ValueError("k must be at least 1")
    ks_by_features: dict[tuple[str, ...], list[int]] = {}
    for features, k in specs:
        ks_by_features.setdefault(tuple(features), []).append(k)

    def fit_feature_set(features: tuple[str, ...]) -> dict[int, KMeansFit]:
        return _sweep(
            complete_cases(df, features),
            features,
            ks_by_features[features],
            keys,
            seed,
            num_starts,
        )

    fits = dict(
        zip(
            ks_by_features,
            side_by_side(df.sparkSession, fit_feature_set, ks_by_features),
        )
    )
    return [fits[tuple(features)][k] for features, k in specs]


def fit_from_labels(
    df: DataFrame,
    features: Sequence[str],
    label_column: str,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Cluster the complete rows, initializing centroids from the mean of each string label.

    Iterates until assignments stop changing, up to ``max_steps``. Adds ``cluster``, the label that
    initialized the row's cluster, and the ``distance`` to its final centroid. Both are null if
    ``label_column`` has no values.
    """
    complete_df = complete_cases(df, features)
    label_means = sorted(group_means(complete_df, features, [label_column]).collect())
    initial_centroids = np.array([row[2:] for row in label_means]).reshape(
        -1, len(features)
    )
    assignment_model = updated_model = KMeansModel(tuple(features), initial_centroids)
    for step in range(max_steps if label_means else 0):
        (fit,) = evaluate_models(
            complete_df, [updated_model], earlier=[assignment_model]
        )
        assignment_model = updated_model
        updated_model = KMeansModel(updated_model.features, fit.means)
        if step and not fit.reassigned:
            break
    cluster_id = col("_cluster")
    output_columns = {
        "cluster": array_lookup([row[0] for row in label_means], cluster_id),
        "distance": sqrt(updated_model.squared_distance(cluster_id)),
    }
    return (
        complete_df.withColumn("_cluster", assignment_model.cluster())
        .withColumns(output_columns)
        .drop("_cluster")
    )


def evaluate_models(
    df: DataFrame,
    models: Sequence[KMeansModel],
    earlier: Sequence[KMeansModel] | None = None,
) -> list[KMeansFit]:
    """Compute per-cluster statistics for each model in one scan.

    ``df`` must have no missing feature values. An empty cluster keeps its centroid as its mean.
    """
    features = list(dict.fromkeys(name for model in models for name in model.features))
    previous_centroids = (
        [model.centroids for model in earlier] if earlier else [None] * len(models)
    )
    kernel_models = [
        ([features.index(name) for name in model.features], model.centroids, centroids)
        for model, centroids in zip(models, previous_centroids)
    ]
    totals_df = (
        df.selectExpr(
            *(f"{measure_sql(name)} AS x{i}" for i, name in enumerate(features))
        )
        .mapInArrow(
            partial(kernels.cluster_totals, models=kernel_models),
            kernels.CLUSTER_TOTALS_SCHEMA,
        )
        .groupBy("model", "cluster", "feature")
        .sum("size", "newcomers", "inertia", "total")
    )
    totals = np.array(sorted(totals_df.collect()))
    fits = []
    for index, model in enumerate(models):
        sums = totals[totals[:, 0] == index, 3:]
        size, reassigned_counts, inertia, total = sums.T.reshape(
            4, *model.centroids.shape
        )
        means = np.divide(total, size, out=model.centroids.copy(), where=size > 0)
        reassigned = int(reassigned_counts[:, 0].sum())
        fits.append(
            KMeansFit(
                model, size[:, 0].astype(np.int64), means, inertia[:, 0], reassigned
            )
        )
    return fits


@dataclass(frozen=True)
class _Spread:
    """The number of complete rows, and the mean and variance of each feature."""

    n: int
    mean: dict[str, float]
    variance: dict[str, float]

    @classmethod
    def measure(cls, df: DataFrame, features: Sequence[str]) -> "_Spread":
        moment_exprs = [
            expr(
                f"if(min({x}) = max({x}), array(min({x}), 0D), array(avg({x}), var_pop({x})))"
            )
            for x in map(measure_sql, features)
        ]
        n, *moments = df.agg(count("*"), *moment_exprs).first()
        mean, variance = (dict(zip(features, values)) for values in zip(*moments))
        return cls(n, mean, variance)

    @property
    def rounding_inertia(self) -> float:
        """The inertia attributable to floating-point rounding error."""
        return (
            1e-26
            * self.n
            * sum(self.mean[f] ** 2 + self.variance[f] for f in self.mean)
        )

    def single_cluster(self, features: Sequence[str]) -> KMeansFit:
        """Return the optimal single-cluster fit, or a fit with no clusters if there are no rows."""
        num_clusters = min(self.n, 1)
        centroids = np.array([self.mean[f] for f in features] * num_clusters).reshape(
            -1, len(features)
        )
        inertias = [
            self.n * sum(self.variance[f] for f in features)
            for _ in range(num_clusters)
        ]
        model = KMeansModel(tuple(features), centroids)
        return KMeansFit(
            model, np.full(num_clusters, self.n), centroids, np.array(inertias)
        )

    def step(self, fit: KMeansFit) -> KMeansModel:
        """Update centroids to their cluster means and sort them. Constant features stay exact."""
        features = fit.model.features
        is_constant = [self.variance[name] == 0 for name in features]
        means = np.where(is_constant, [self.mean[name] for name in features], fit.means)
        return KMeansModel(features, np.array(sorted(means.tolist())))

    def has_settled(self, fit: KMeansFit) -> bool:
        """Return whether the fit has converged: every centroid shift is within tolerance."""
        stddev = np.sqrt([self.variance[name] for name in fit.model.features])
        shift = np.abs(fit.means - fit.model.centroids)
        return bool(np.all((shift <= TOLERANCE * stddev) | (stddev == 0)))


def _sweep(
    df: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    keys: Sequence[str],
    seed: int,
    num_starts: int,
) -> dict[int, KMeansFit]:
    """For each k, evaluate all initializations on all rows and refine the lowest-inertia one."""
    stats = _Spread.measure(df, features)
    fits = dict.fromkeys(ks, stats.single_cluster(features))
    pending_ks = [k for k, fit in fits.items() if k > 1 and fit.inertia > 0]
    for attempt in range(_MAX_SAMPLING_ROUNDS):
        if not pending_ks:
            break
        # The lowest-inertia fit so far best indicates which rows are still underrepresented.
        reference_fit = min((fits[k] for k in pending_ks), key=attrgetter("inertia"))
        candidates = Candidates.draw(
            df, keys, reference_fit, max(pending_ks), seed + attempt
        )
        proposals = [
            (k, *start)
            for k in pending_ks
            for start in candidates.propose(k, num_starts, seed)
        ]
        evaluated_fits = evaluate_models(df, [model for _, model, _ in proposals])
        worst_first = sorted(
            zip(evaluated_fits, proposals), key=lambda pair: -pair[0].inertia
        )
        best_by_k = {k: (fit, estimate) for fit, (k, _, estimate) in worst_first}
        slack = (
            math.inf if attempt == _MAX_SAMPLING_ROUNDS - 1 else stats.rounding_inertia
        )
        inertia_limits = [_INERTIA_SLACK * best_by_k[k][1] + slack for k in pending_ks]
        fits.update(
            zip(
                pending_ks,
                _iterate_to_convergence(
                    df, [best_by_k[k][0] for k in pending_ks], stats, inertia_limits
                ),
            )
        )
        pending_ks = [
            k for k, limit in zip(pending_ks, inertia_limits) if fits[k].inertia > limit
        ]
    return fits


def _iterate_to_convergence(
    df: DataFrame,
    initial_fits: Sequence[KMeansFit],
    stats: _Spread,
    inertia_limits: Sequence[float],
) -> list[KMeansFit]:
    """Iterate each model at least once, until it converges or its inertia exceeds its limit."""
    fits = list(initial_fits)
    active_indices = list(range(len(fits)))
    for _ in range(MAX_STEPS):
        for i, fit in zip(
            active_indices,
            evaluate_models(df, [stats.step(fits[i]) for i in active_indices]),
        ):
            fits[i] = fit
        within_limit = [
            i for i in active_indices if fits[i].inertia <= inertia_limits[i]
        ]
        active_indices = [i for i in within_limit if not stats.has_settled(fits[i])]
        if not active_indices:
            break
    return fits
