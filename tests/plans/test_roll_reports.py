"""Test that randomized and approximate property reports stay within their stated bounds."""

import numpy as np
import pandas as pd
import pytest

from prepkit.plans import (
    estimate_error,
    home_clusters,
    roll_outliers,
    roll_profile,
    roll_sampling,
)
from prepkit.sources.catalog import PROPERTIES, TRANSACTIONS
from tests.clustering import assert_good_clustering, squared_distances
from tests.plans.checks import (
    assert_exact_split,
    assert_scaled_by_train,
    assert_within_rank_error,
)
from tests.support import run_sql, read_source_pandas, to_pandas


@pytest.fixture(scope="module")
def roll(awkward_dir):
    return read_source_pandas(awkward_dir, PROPERTIES).set_index("id").sort_index()


@pytest.fixture(scope="module")
def pairs(awkward_dir):
    return run_sql(
        awkward_dir, "FROM $sale_pairs WHERE logerror IS NOT NULL"
    ).to_pandas()


def test_sample_returns_1000_unmodified_records(spark, awkward_dir, roll):
    sample = to_pandas(roll_sampling.sample_properties(spark, awkward_dir), "id")
    assert len(sample) == 1_000
    pd.testing.assert_frame_equal(sample, roll.loc[sample.index, sample.columns])


def test_each_record_is_in_exactly_one_split(spark, awkward_dir, roll):
    actual = to_pandas(roll_sampling.split_three_way(spark, awkward_dir), "id")
    assert actual.parcelid.equals(roll.parcelid)
    assert_exact_split(actual.split)


def test_stable_split_deduplicates_transactions(spark, awkward_dir, sample_dir):
    actual = to_pandas(
        roll_sampling.approx_stable_split(spark, awkward_dir), "transaction_id"
    )
    id_counts = read_source_pandas(
        awkward_dir, TRANSACTIONS
    ).transaction_id.value_counts()
    assert actual.copies.to_dict() == id_counts.to_dict()
    baseline = to_pandas(
        roll_sampling.approx_stable_split(spark, sample_dir), "transaction_id"
    )
    assert actual.split.equals(baseline.split)


def test_approx_quartiles_are_within_rank_error(spark, larger_sample_dir):
    source = read_source_pandas(larger_sample_dir, PROPERTIES)
    actual = roll_profile.approx_column_quartiles(spark, larger_sample_dir).collect()
    assert len(actual) == 3 * 35
    for name, percentile, n, estimate in actual:
        assert n == source[name].count()
        assert_within_rank_error(estimate, source[name].dropna(), percentile / 100)


def test_approx_fences_are_within_rank_error_with_exact_counts(
    spark, larger_sample_dir
):
    source = read_source_pandas(larger_sample_dir, PROPERTIES)
    price = source.taxvaluedollarcnt / source.calculatedfinishedsquarefeet.replace(
        0, np.nan
    )
    prices_by_zip = price.dropna().groupby(source.regionidzip)
    actual = roll_outliers.approx_fences_by_zip(spark, larger_sample_dir).collect()
    assert len(actual) == prices_by_zip.ngroups
    for zip_code, n, q1, q3, lower, upper, num_outliers in actual:
        values = prices_by_zip.get_group(zip_code)
        assert_within_rank_error(q1, values, 0.25)
        assert_within_rank_error(q3, values, 0.75)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert (n, num_outliers) == (len(values), (~values.between(lower, upper)).sum())


def test_scatter_sample_uses_1000_distinct_pairs(spark, awkward_dir, pairs):
    keys = ["transaction_id", "id"]
    points = to_pandas(
        estimate_error.error_scatter_sample(spark, awkward_dir), [*keys, "feature"]
    )
    pivoted = points.x.unstack()
    assert (len(points), pivoted.shape) == (10_000, (1_000, 10))
    source = pairs.drop_duplicates(keys).set_index(keys)
    np.testing.assert_array_equal(pivoted, source.loc[pivoted.index, pivoted.columns])
    error_cols = ["abs_error", "error_sign"]
    np.testing.assert_array_equal(
        points[error_cols], source.loc[points.index.droplevel(2), error_cols]
    )


def test_bootstrap_intervals_match_numpy_resampling(spark, awkward_dir, pairs):
    groups = pairs.groupby(["county", "error_sign"]).abs_error
    actual = estimate_error.bootstrap_error_intervals(spark, awkward_dir).collect()
    assert len(actual) == groups.ngroups
    for county, sign, n, mean, lower, upper in actual:
        errors = groups.get_group((county, sign))
        assert (n, mean) == (len(errors), pytest.approx(errors.mean()))
        resampled_means = (
            np.random.default_rng(0).choice(errors, (5_000, n)).mean(axis=1)
        )
        assert 0.005 <= (resampled_means < lower).mean() <= 0.06
        assert 0.94 <= (resampled_means < upper).mean() <= 0.995


def test_holdout_clustering_fits_on_train_only(spark, awkward_dir, roll):
    tables = home_clusters.run_holdout_clustering(spark, awkward_dir).tables()
    features = (
        roll[["latitude", "longitude"]].assign(age=2022 - roll.yearbuilt).dropna()
    )
    homes = to_pandas(tables["assignments"], "id")
    assert homes.index.equals(features.index)
    assert_exact_split(homes.split)
    assert_scaled_by_train(homes.join(features), list(features))
    centroids = to_pandas(tables["centroids"], "cluster").to_numpy()
    scaled = homes.filter(like="_scaled").to_numpy()
    is_train = homes.split == "train"
    assert_good_clustering(scaled[is_train], homes.cluster[is_train], centroids)
    np.testing.assert_allclose(
        homes.distance**2, squared_distances(scaled, centroids).min(axis=1)
    )
    fit = to_pandas(tables["fit_by_split"])
    inertia = (fit["size"] * fit.mean_inertia).groupby(
        fit.split
    ).sum() / homes.split.value_counts()
    assert inertia["test"] == pytest.approx(inertia["train"], rel=0.25)


def test_errors_are_aggregated_by_location_cluster(spark, awkward_dir, roll, pairs):
    clusters = to_pandas(
        home_clusters.error_by_location_cluster(spark, awkward_dir), "cluster"
    )
    coords = roll[["latitude", "longitude"]].dropna()
    centroids = clusters.iloc[:, :2].to_numpy()
    labels = squared_distances(coords.to_numpy(), centroids).argmin(axis=1)
    assert_good_clustering(coords, labels, centroids)
    assert clusters.num_properties.tolist() == np.bincount(labels, minlength=6).tolist()
    by_cluster = pairs.groupby(pairs.id.map(pd.Series(labels, coords.index)))
    assert clusters.n.tolist() == by_cluster.size().tolist()
    expected = by_cluster[["logerror", "abs_error"]].mean()
    np.testing.assert_allclose(clusters[["mean_logerror", "mean_abs_error"]], expected)


def test_outlier_screening_reports_flagged_row_count(spark, sample_dir):
    tables = roll_outliers.run_outlier_screening(spark, sample_dir).tables()
    flags = to_pandas(tables["flags"])
    assert tables["flagged_rows"].collect() == [(len(flags), flags.is_outlier.sum())]
