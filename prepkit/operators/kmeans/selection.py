"""Selecting the features and the number of clusters for k-means."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from prepkit.functions.draws import DEFAULT_SEED
from prepkit.operators.binning import pair_density
from prepkit.operators.kmeans.fitting import fit_kmeans_sweep
from prepkit.workspace import local_table

_GRID_BINS = 20


def elbow(inertias: Sequence[float]) -> tuple[int, float]:
    """Return the elbow ``k`` and its strength, given the inertias for k = 1, 2, ...

    Without real clusters, inertia follows a power law in k, a straight line on log-log axes. The
    elbow is the point furthest below the line between the curve's endpoints. Its strength is the
    relative reduction in inertia from that line: about 0 for no clusters, 1 for perfect ones.
    """
    curve = np.array(inertias)
    zero_indices = np.flatnonzero(curve <= 1e-12 * curve[0])
    if zero_indices.size:
        return int(zero_indices[0]) + 1, float(zero_indices[0] > 0)
    normalized_log_k = np.log(np.arange(1, len(curve) + 1)) / math.log(len(curve))
    reduction = 1 - curve / (curve[0] * (curve[-1] / curve[0]) ** normalized_log_k)
    return int(reduction.argmax()) + 1, float(reduction.max())


def rank_feature_pairs(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    max_k: int = 11,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank every pair of ``features`` by how well it clusters; ``rank`` 1 is the recommendation.

    ``k`` and ``elbow_strength`` come from the pair's inertia curve, and ``explained_variance`` is
    the fraction of its variance that ``k`` clusters explain. ``concentration`` comes from its joint
    histogram: 0 if rows are uniform over the grid, 1 if all fall in one cell. ``score`` is the
    product of the three metrics, so a pair ranks high only if it does well on all of them.
    Each pair is fitted on all the rows that have both its features.
    Features are not standardized, so scale them first unless they share a unit.
    """
    pairs = list(combinations(sorted(features), 2))
    specs = [(pair, k) for pair in pairs for k in range(1, max_k + 1)]
    fits = fit_kmeans_sweep(df, specs, keys, seed)
    curves = np.reshape([fit.inertia for fit in fits], (len(pairs), max_k))
    concentration = _grid_concentration(df, features)
    scored_pairs = []
    for pair, curve in zip(pairs, curves):
        k, strength = elbow(curve)
        explained_variance = 1 - curve[k - 1] / curve[0] if curve[0] else 0.0
        metrics = (strength, explained_variance, concentration.get(pair, 0.0))
        scored_pairs.append((*pair, k, *metrics, math.prod(metrics)))
    scored_pairs.sort(key=lambda row: -row[-1])
    return local_table(
        df.sparkSession,
        [(rank, rank == 1, *row) for rank, row in enumerate(scored_pairs, 1)],
        """rank int, recommended boolean, feature_x string, feature_y string, k int,
        elbow_strength double, explained_variance double, concentration double, score double""",
    )


def _grid_concentration(
    df: DataFrame, features: Sequence[str]
) -> dict[tuple[str, str], float]:
    """Return one minus the normalized entropy of each feature pair's joint histogram."""
    bin_count = col("num_rows")
    entropy = log(F.sum(bin_count)) - F.sum(bin_count * log(bin_count)) / F.sum(
        bin_count
    )
    histograms = pair_density(df, features, _GRID_BINS).groupBy("column_x", "column_y")
    rows = histograms.agg(1 - entropy / math.log(_GRID_BINS**2)).collect()
    return {(x, y): concentration for x, y, concentration in rows}
