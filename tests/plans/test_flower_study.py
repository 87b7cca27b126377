"""Tests for the flower clustering study."""

import numpy as np
import pytest

from prepkit.plans import flowers
from prepkit.sources.catalog import FLOWERS
from tests.clustering import assert_good_clustering, run_lloyd, squared_distances
from tests.support import read_source_pandas, to_pandas

FEATURES = list(flowers.FEATURES)


@pytest.fixture(scope="module")
def source(awkward_dir):
    return read_source_pandas(awkward_dir, FLOWERS).set_index("flower_id").sort_index()


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return flowers.run_flower_study(spark, awkward_dir).tables()


def test_assignments_centroids_and_species_counts_are_consistent(source, tables):
    actual = to_pandas(tables["assignments"], "flower_id")
    assert actual[[*FEATURES, "species"]].equals(source[[*FEATURES, "species"]])
    assert actual.cluster.notna().equals(source[FEATURES].notna().all(axis=1))
    clustered = actual.dropna(subset="cluster").astype({"cluster": int})
    summary = to_pandas(tables["centroids"], "cluster")
    centroids = summary.filter(like="centroid_").to_numpy()
    assert_good_clustering(clustered[FEATURES], clustered.cluster, centroids)
    np.testing.assert_array_equal(
        clustered.filter(like="centroid_"), centroids[clustered.cluster]
    )

    by_cluster = clustered.groupby("cluster")
    assert summary["size"].tolist() == by_cluster.size().tolist()
    np.testing.assert_allclose(
        summary.filter(like="mean_"), by_cluster[FEATURES].mean()
    )
    crosstab = (
        to_pandas(tables["cluster_vs_species"])
        .fillna("?")
        .set_index(["cluster", "species"])
    )
    expected = clustered.fillna("?").value_counts(["cluster", "species"])
    assert crosstab.num_flowers.to_dict() == expected.to_dict()


def test_elbow_curve_is_near_optimal_for_every_k(source, tables):
    points = source[FEATURES].dropna().to_numpy()
    curve = to_pandas(tables["elbow"], ["k", "cluster"])
    assert len(curve) == 65
    for _, clusters in curve.groupby("k"):
        centroids = clusters.filter(like="centroid_").to_numpy()
        distances = squared_distances(points, centroids)
        assert_good_clustering(points, distances.argmin(axis=1), centroids)
        assert (
            clusters["size"].tolist() == np.bincount(distances.argmin(axis=1)).tolist()
        )
        assert set(clusters.n) == {len(points)}
        np.testing.assert_allclose(clusters.inertia, distances.min(axis=1).sum())


@pytest.mark.parametrize("k", [2, 3])
def test_clustering_with_three_features(source, tables, k):
    actual = to_pandas(tables["wider_assignments"], ["k", "flower_id"]).loc[k]
    points = source[[*FEATURES, "petal_length"]].dropna()
    assert actual.index.equals(source.index)
    assert actual.dropna(how="all").index.equals(points.index)
    centroids = (
        actual.dropna().drop_duplicates().set_index("cluster").sort_index().to_numpy()
    )
    assert len(centroids) == k
    assert_good_clustering(points, actual.cluster.dropna(), centroids)


def test_kmeans_initialized_from_species_means(spark, awkward_dir, source):
    points = source[list(flowers.NUMERIC_COLUMNS)].dropna()
    initial_centroids = points.groupby(source.species.str.lower()).mean()
    labels, centroids = run_lloyd(points.to_numpy(), initial_centroids.to_numpy())
    actual = to_pandas(flowers.kmeans_from_labels(spark, awkward_dir), "flower_id")
    assert actual.cluster.tolist() == initial_centroids.index[labels].tolist()
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(points - centroids[labels], axis=1)
    )


def test_recommended_clustering_recovers_species(spark, sample_dir):
    best, *others = flowers.choose_features_and_k(spark, sample_dir).collect()
    assert len(others) == 5
    labeled = read_source_pandas(sample_dir, FLOWERS).dropna()
    points = labeled[[best.feature_x, best.feature_y]].to_numpy()
    initial_centroids = np.quantile(points, (np.arange(best.k) + 0.5) / best.k, axis=0)
    counts = labeled.groupby(
        [run_lloyd(points, initial_centroids)[0], labeled.species.str.lower()]
    ).size()
    assert counts.groupby(level=0).max().sum() > 0.8 * len(labeled)


def test_empty_input_returns_empty_tables(spark, empty_dir):
    tables = flowers.run_flower_study(spark, empty_dir).tables()
    assert all(df.collect() == [] for df in tables.values())
