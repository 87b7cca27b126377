"""Tests for k-means clustering quality, determinism and degenerate inputs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from prepkit.operators import kmeans
from prepkit.operators.kmeans import (
    KMeansModel,
    fit_from_labels,
    fit_kmeans,
    fit_kmeans_sweep,
)
from prepkit.operators.kmeans.seeding import Candidates
from prepkit.operators.kmeans.selection import elbow
from tests.clustering import assert_good_clustering, run_lloyd
from tests.support import collect_sorted_rows, to_pandas

FEATURE_COLUMNS = ["x.1", "y"]


@pytest.fixture
def plane(spark):
    def make_points_df(points):
        x, y = np.array(points, dtype=float).reshape(-1, 2).T
        return spark.createDataFrame(
            pa.table({"id": np.arange(len(x)), "x.1": x, "y": y})
        )

    return make_points_df


def test_fits_two_well_separated_clusters(spark, plane):
    fit = fit_kmeans(
        plane([(10, 0), (10, 2), (0, 0), (0, 2), (math.nan, 5)]),
        FEATURE_COLUMNS,
        2,
        ["id"],
    )
    assert collect_sorted_rows(fit.summary(spark)) == [
        (0, 0, 1, 2, 0, 1, 2),
        (1, 10, 1, 2, 10, 1, 2),
    ]
    assert fit.inertia == 4


def test_assign_breaks_ties_by_lowest_cluster_id_and_returns_null_for_missing_features(
    spark, plane
):
    model_df = KMeansModel(
        tuple(FEATURE_COLUMNS), np.array([[0.0, 0.0], [6.0, 0.0]])
    ).to_table(spark)
    model = KMeansModel.from_table(model_df.orderBy(model_df.cluster.desc()))
    df = plane([(3, 4), (3.1, 0), (math.nan, 0), (-1, 0)]).replace(
        -1.0, None, subset=["y"]
    )
    assert [row[3:] for row in model.assign(df).orderBy("id").collect()] == [
        (0, 0.0, 0.0, 5.0),
        (1, 6.0, 0.0, 2.9),
        (None, None, None, None),
        (0, 0.0, 0.0, 1.0),
    ]


@pytest.mark.parametrize("distinct", [0, 1, 2])
def test_fewer_distinct_points_than_clusters(spark, plane, distinct):
    df = plane([(0.1 * i, 0.7) for i in range(distinct)] * 30)
    fit = fit_kmeans(df, FEATURE_COLUMNS, 3, ["id"])
    assert fit.sizes.tolist() == [30] * distinct
    assert fit.summary(spark).count() == distinct
    assert fit.model.assign(df).where("distance < 1e-12").count() == 30 * distinct


def test_sweep_is_near_optimal_and_independent_of_partitioning(plane):
    rng = np.random.default_rng(8)
    centers = rng.uniform(0, 30, (7, 2))
    points = centers[rng.zipf(1.7, 9_000) % 7] + rng.normal(size=(9_000, 2))
    df = plane(points)
    specs = [(FEATURE_COLUMNS, k) for k in (2, 7, 10)]
    fits = fit_kmeans_sweep(df, specs, ["id"])
    for fit, repartitioned_fit in zip(
        fits, fit_kmeans_sweep(df.repartition(3), specs, ["id"])
    ):
        np.testing.assert_allclose(
            repartitioned_fit.model.centroids, fit.model.centroids, rtol=1e-12
        )
        labels = to_pandas(fit.model.assign(df), "id").cluster
        assert labels.value_counts().sort_index().tolist() == fit.sizes.tolist()
        assert_good_clustering(points, labels, fit.model.centroids, starts=6)


def test_extreme_outliers_form_singleton_clusters(spark):
    outlier_expr = "CASE id WHEN 0 THEN 1e12 WHEN 1 THEN 1e8 WHEN 2 THEN -1e4 END"
    df = spark.range(200_000).selectExpr(
        "id", f"nvl({outlier_expr}, randn(1)) AS x", "randn(2) AS y"
    )
    assert fit_kmeans(df, ["x", "y"], 4, ["id"]).sizes.tolist() == [1, 199_997, 1, 1]


def test_clusters_are_ordered_by_next_feature_when_first_is_constant(plane):
    fit = fit_kmeans(
        plane([(0.1, y) for y in [9] * 3 + [5] * 7 + [1] * 10]),
        FEATURE_COLUMNS,
        3,
        ["id"],
    )
    assert fit.model.centroids.tolist() == [[0.1, 1], [0.1, 5], [0.1, 9]]


def test_fit_from_labels_matches_lloyd_reference(spark):
    rng = np.random.default_rng(10)
    points = rng.normal(size=(120, 2)) + 3 * rng.integers(0, 2, (120, 2))
    labels = rng.choice(np.array(["a", "b", "c", None]), 120)
    columns = {"id": range(120), "name": labels, **dict(zip(FEATURE_COLUMNS, points.T))}
    df = spark.createDataFrame(pa.table(columns))
    actual = to_pandas(fit_from_labels(df, FEATURE_COLUMNS, "name"), "id")
    expected, centroids = run_lloyd(
        points, np.array([points[labels == label].mean(axis=0) for label in "abc"])
    )
    assert actual.cluster.tolist() == ["abc"[cluster_id] for cluster_id in expected]
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(points - centroids[expected], axis=1)
    )


def test_fit_from_labels_keeps_empty_cluster_centroid_and_returns_null_without_labels(
    table,
):
    df = table(
        [("b", -1.0), ("b", 1.0), ("a", -1.0), ("a", 1.0)], "name string, x double"
    )
    assert {row[2:] for row in fit_from_labels(df, ["x"], "name").collect()} == {
        ("a", 1.0)
    }
    unlabeled_df = table([(None, 1.0), ("a", None)], "name string, x double")
    assert fit_from_labels(unlabeled_df, ["x"], "name").collect() == [
        (None, 1.0, None, None)
    ]


def test_fit_from_labels_seeds_one_cluster_per_label_at_high_cardinality(spark):
    df = spark.range(2_400).selectExpr(
        "string(id DIV 2) AS name", "10D * (id DIV 2) + id % 2 AS x"
    )
    clustered_df = fit_from_labels(df, ["x"], "name")
    assert clustered_df.where("cluster = name AND distance = 0.5").count() == 2_400


def test_sweep_excludes_row_only_from_fits_using_its_missing_feature(table):
    df = table(
        [(1, 0.0, 0.0), (2, 4.0, 4.0), (3, 4.0, None)], "id int, x double, y double"
    )
    x_fit, xy_fit = fit_kmeans_sweep(df, [(["x"], 2), (["x", "y"], 2)], ["id"])
    assert (x_fit.sizes.tolist(), xy_fit.sizes.tolist()) == ([1, 2], [1, 1])


def test_initializations_are_ranked_on_full_data_not_candidate_estimates(
    plane, monkeypatch
):
    local_optimum = KMeansModel(
        tuple(FEATURE_COLUMNS), np.array([[5.0, 0.0], [5.0, 1.0]])
    )
    global_optimum = KMeansModel(
        tuple(FEATURE_COLUMNS), np.array([[0.0, 0.5], [10.0, 0.5]])
    )
    monkeypatch.setattr(
        Candidates,
        "propose",
        lambda *_: [(local_optimum, 200.0), (global_optimum, 300.0)],
    )
    assert (
        fit_kmeans(
            plane([(0, 0), (0, 1), (10, 0), (10, 1)]), FEATURE_COLUMNS, 2, ["id"]
        ).inertia
        == 1
    )


def test_fit_from_labels_stops_at_max_steps(table):
    df = table([("a", 0.0), ("b", 2.0), (None, 10.0)], "name string, x double")
    clustered_df = fit_from_labels(df, ["x"], "name", max_steps=1).select(
        "x", "cluster", "distance"
    )
    assert collect_sorted_rows(clustered_df) == [
        (0.0, "a", 0.0),
        (2.0, "b", 4.0),
        (10.0, "b", 4.0),
    ]


def test_finds_elbow_of_inertia_curve():
    assert elbow([100, 45, 5, 4.2, 3.6, 3.1])[0] == 3
    assert elbow([100 / k for k in range(1, 9)])[1] == pytest.approx(0)
    assert elbow([8, 0, 0]) == (2, 1.0)
    assert elbow([0, 0, 0]) == (1, 0.0)


def test_recommends_informative_features_and_true_cluster_count(spark):
    rng = np.random.default_rng(11)
    informative_features = 10 * rng.integers(0, 2, (2, 1_500)) + rng.normal(
        size=(2, 1_500)
    )
    columns = {
        "id": range(1_500),
        "a": informative_features[0],
        "noise": rng.normal(0, 5, 1_500),
    }
    df = spark.createDataFrame(pa.table({**columns, "z": informative_features[1]}))
    best, *others = kmeans.rank_feature_pairs(df, ["a", "noise", "z"], ["id"]).collect()
    assert best[:5] == (1, True, "a", "z", 4)
    assert [row.recommended for row in others] == [False, False]
