"""Tests for the customer preparation and segmentation jobs."""

import numpy as np
import pandas as pd
import pytest

from prepkit.plans import customers, segments
from prepkit.sources.catalog import CUSTOMERS
from tests.clustering import assert_good_clustering
from tests.plans.checks import assert_exact_split, assert_scaled_by_train
from tests.support import read_source_pandas, to_pandas

MEASURES = list(customers.NUMERIC_COLUMNS)


def customer_frame(data_dir: str) -> pd.DataFrame:
    return read_source_pandas(data_dir, CUSTOMERS).set_index("customer_id").sort_index()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_wrangle_customers_matches_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    source = customer_frame(data_dir)
    q1, q3 = source[MEASURES].quantile([0.25, 0.75]).to_numpy()
    excess = (
        (source[MEASURES] - (q3 + 1.5 * (q3 - q1)))
        .clip(lower=0)
        .add_suffix("_upper_outliers")
    )
    pruned = source.join(excess).loc[:, lambda pdf: pdf.count() >= round(len(pdf) / 2)]
    pruned = pruned[pruned.count(axis=1) >= round(0.75 * pruned.shape[1])]

    actual = to_pandas(customers.wrangle_customers(spark, data_dir), "customer_id")
    numeric_cols = [*MEASURES, *excess]
    pd.testing.assert_frame_equal(
        actual[numeric_cols], pruned.reindex(columns=numeric_cols), check_dtype=False
    )
    assert_exact_split(actual.split)
    assert_scaled_by_train(actual, numeric_cols)
    for name in customers.CATEGORICAL_COLUMNS:
        train_levels = set(pruned.loc[actual.split == "train", name].dropna())
        expected = [
            f"{name}_{value}" if value in train_levels else None
            for value in pruned[name]
        ]
        assert actual[f"{name}_indicator"].tolist() == expected


def test_customer_job_exports_csv_and_returns_encoded_splits(
    spark, sample_dir, tmp_path
):
    tables = customers.run_customer_job(spark, sample_dir, str(tmp_path)).tables()
    source = customer_frame(sample_dir)
    assert sum(len(pd.read_csv(file)) for file in tmp_path.glob("*/*.csv")) == len(
        source
    )
    assert to_pandas(tables["head"]).customer_id.tolist() == source.index[:5].tolist()
    assert tables["excess_statistics"].count() == 3
    for name, num_rows, num_columns in tables["split_shapes"].collect():
        assert to_pandas(tables[f"{name}_scaled"]).shape == (num_rows, num_columns)
    train = to_pandas(tables["train_scaled"], "customer_id")
    assert (train.min().min(), train.max().max()) == (0, 1)
    has_gender = source.gender.notna()[train.index]
    assert train.filter(like="gender_").sum(axis=1).tolist() == has_gender.tolist()


def test_empty_input_returns_empty_results(spark, empty_dir):
    assert customers.wrangle_customers(spark, empty_dir).collect() == []
    assert segments.kmeans_scaling_effect(spark, empty_dir).collect() == []


def test_segmentation_assignments_and_profile(spark, awkward_dir):
    tables = segments.run_segmentation(spark, awkward_dir).tables()
    source = customer_frame(awkward_dir)
    actual = to_pandas(tables["assignments"], "customer_id")
    complete = source[MEASURES].dropna()
    assert actual.index.equals(source.index)
    assert actual.drop(complete.index).isna().all(axis=None)
    actual = actual.loc[complete.index].astype({"cluster": int})
    scaled = (complete - complete.min()) / (complete.max() - complete.min())
    np.testing.assert_allclose(actual.filter(like="_scaled"), scaled)
    centroids = to_pandas(tables["centroids"], "cluster").to_numpy()
    assert len(centroids) == 5
    assert_good_clustering(scaled, actual.cluster, centroids)
    distance = np.linalg.norm(scaled - centroids[actual.cluster], axis=1)
    np.testing.assert_allclose(actual.distance, distance, atol=1e-12)
    by_cluster = complete.groupby(actual.cluster)
    expected = pd.concat([by_cluster.size(), by_cluster.mean()], axis=1)
    np.testing.assert_allclose(to_pandas(tables["profile"], "cluster"), expected)


def test_raw_and_scaled_clusterings_fit_their_feature_spaces(spark, sample_dir):
    tables = segments.run_scaling_comparison(spark, sample_dir).tables()
    actual = to_pandas(tables["assignments"], "customer_id")
    raw = customer_frame(sample_dir)[MEASURES].dropna()
    pd.testing.assert_frame_equal(actual[MEASURES], raw, check_dtype=False)
    assert_good_clustering(raw, actual.cluster_raw)
    assert_good_clustering(
        (raw - raw.min()) / (raw.max() - raw.min()), actual.cluster_scaled
    )
    cluster_cols = ["cluster_raw", "cluster_scaled"]
    overlap = to_pandas(tables["overlap"], cluster_cols).num_customers
    assert overlap.to_dict() == actual.groupby(cluster_cols).size().to_dict()
    assert tables["raw_profile"].count() == tables["scaled_profile"].count() == 5
