"""Tests that a report called with only a data directory still writes all of its job's tables."""

import logging
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from prepkit.functions.columns import MissingColumnError
from prepkit.plans import (
    customers,
    exploration,
    flowers,
    home_clusters,
    roll_cleaning,
    roll_outliers,
    roll_sampling,
    segments,
    wrangling,
)
from prepkit.plans.acquisition import acquire_properties
from prepkit.sources.catalog import CUSTOMERS, PROPERTIES, SCHEMAS, table_path
from prepkit.workspace import CHECKPOINT_SETTING, settings
from tests.datasets import write_table
from tests.support import assert_same_table, run_sql, to_pandas

SPLIT_NAMES = ("train", "validate", "test")


@pytest.fixture
def delivered(spark, sample_dir, caplog):
    """Provide a runner that returns a report's result and the tables in its logged output path."""

    def run_report(report, data_dir=sample_dir):
        with caplog.at_level(logging.INFO, "prepkit"):
            result = to_pandas(report(spark, data_dir))
        output_dir = Path(caplog.records[-1].args[0].removeprefix("file:"))
        return result, {
            path.name: pq.read_table(path).to_pandas() for path in output_dir.iterdir()
        }

    return run_report


def link_sample_tables(sample_dir, target_dir, but=()):
    target_dir.mkdir()
    for name in SCHEMAS.keys() - set(but):
        Path(table_path(str(target_dir), name)).symlink_to(table_path(sample_dir, name))
    return str(target_dir)


@pytest.mark.parametrize(
    "report",
    [
        wrangling.wrangle_properties,
        wrangling.wrangle_properties_basic,
        customers.wrangle_customers,
        roll_sampling.split_three_way,
    ],
)
def test_writes_splits_shapes_and_profile(delivered, report):
    result, tables = delivered(report)
    key = result.columns[0]
    sizes = tables["split_shapes"].set_index("split").num_rows
    for name in SPLIT_NAMES:
        assert sorted(tables[name][key]) == sorted(result[key][result.split == name])
        assert sizes[name] == len(tables[name])
    if report is not roll_sampling.split_three_way:
        assert set(tables["profile"].column_name) >= set(tables["full"]) - {key}
        features = tables["scaler"].column_name
        train, test, scaled = (
            tables[name][features] for name in ("train", "test", "test_scaled")
        )
        expected = (test - train.min()) / (train.max() - train.min()).replace(0, 1)
        np.testing.assert_allclose(scaled.sum(), expected.sum())


def test_writes_audit_tables(delivered, sample_dir):
    result, tables = delivered(wrangling.audit_acquired_properties)
    homes = run_sql(sample_dir, "FROM $acquire_properties").to_pandas()
    assert dict(tables["rows_per_fips"].values) == homes.fips.value_counts().to_dict()
    assert set(tables["profile"].column_name) >= set(result.column_name)


@pytest.mark.parametrize(
    "report", [wrangling.clean_properties, roll_cleaning.drop_sparse_data]
)
def test_writes_pruned_table(delivered, report):
    result, tables = delivered(report)
    (pruned,) = tables.values()
    assert sorted(pruned.id) == sorted(result.id)
    assert "storytypeid" not in pruned and "bedroomcnt" in pruned


def test_writes_outlier_counts(delivered, caplog):
    flags, tables = delivered(roll_outliers.flag_outliers)
    assert tables["flagged_rows"].values.tolist() == [
        [len(flags), flags.is_outlier.sum()]
    ]
    assert f"num_outliers={flags.is_outlier.sum()}" in caplog.text
    trimmed, tables = delivered(exploration.trim_prepared_properties)
    ((num_homes, num_removed),) = tables["outliers_removed"].values
    assert 0 < num_removed == num_homes - len(trimmed)


def test_no_outliers_remain_after_trimming(delivered):
    _, tables = delivered(roll_outliers.error_trimming_steps)
    errors = tables["remaining"].logerror
    q1, q3 = errors.quantile([0.25, 0.75])
    assert errors.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)).all()


def test_writes_exploration_tables(spark, sample_dir, delivered):
    _, tables = delivered(exploration.explore_valuation_error)
    assert len(tables) == 15 and all(len(table) for table in tables.values())
    assert tables["error_by_home_size"].n.sum() == len(tables["trimmed"])
    train_only = to_pandas(
        exploration.error_by_home_size(spark, sample_dir, train_only=True)
    )
    assert 0.45 < train_only.n.sum() / len(tables["trimmed"]) < 0.67


def test_error_size_by_sign_matches_pooled_t_test(spark, sample_dir):
    errors = run_sql(sample_dir, "FROM $complete_homes").to_pandas().logerror
    r = np.corrcoef(errors.abs(), errors >= 0)[0, 1]
    (result,) = exploration.error_size_by_sign(spark, sample_dir).collect()
    assert result.f_statistic == pytest.approx((len(errors) - 2) * r**2 / (1 - r**2))


def test_writes_flower_study_tables(delivered):
    result, tables = delivered(flowers.cluster_flowers)
    assert set(tables["elbow"].k) == set(range(2, 12))
    assert (
        tables["centroids"]
        .set_index("cluster")["size"]
        .eq(result.cluster.value_counts())
        .all()
    )
    points = tables["scatter_points"]
    clustered = result.dropna(subset="cluster")
    assert len(points.merge(clustered)) == len(points) == min(len(clustered), 1_000)


@pytest.mark.parametrize(
    "report", [segments.segment_customers, home_clusters.cluster_properties_holdout]
)
def test_writes_scaler_and_centroids(delivered, report):
    result, tables = delivered(report)
    centroids = tables["centroids"].set_index("cluster")
    assert set(centroids.index) == set(result.cluster.dropna())
    assert (
        centroids.shape[1] == len(tables["scaler"])
        and centroids.stack().between(0, 1).all()
    )


def test_writes_scaling_comparison_tables(delivered):
    result, tables = delivered(segments.kmeans_scaling_effect)
    cluster_cols = ["cluster_raw", "cluster_scaled"]
    assert dict(tables["overlap"].set_index(cluster_cols).num_customers) == dict(
        result.value_counts(cluster_cols)
    )
    assert set(tables["raw_profile"].cluster_raw) == set(result.cluster_raw.dropna())


def test_indicator_names_match_active_one_hot_columns(delivered, larger_sample_dir):
    result, tables = delivered(customers.one_hot_customers, larger_sample_dir)
    names = tables["levels"].indicator
    assert names.str.lower().nunique() < len(names)
    indicators = tables["indicators"].set_index("customer_id")[names].stack()
    active = result.dropna(subset="indicator")
    assert set(indicators[indicators == 1].index) == set(
        zip(active.customer_id, active.indicator)
    )


def test_one_hot_encodes_high_cardinality_column(delivered, sample_dir, tmp_path):
    rows = pq.read_table(table_path(sample_dir, CUSTOMERS)).take(np.zeros(12_000, int))
    rows = rows.set_column(0, "customer_id", [np.arange(12_000)])
    segment = pa.array(f"{n:05}" for n in range(12_000))
    write_table(rows.set_column(2, "segment", segment), tmp_path, CUSTOMERS)
    result, _ = delivered(customers.one_hot_customers, str(tmp_path))
    actual = result[result.source_column == "segment"]
    assert (
        (actual.position == actual.customer_id).sum()
        == 12_000
        == actual.num_levels.min()
    )


def test_default_snapshot_persists_in_checkpoint_dir_after_source_deletion(
    spark, sample_dir, tmp_path
):
    data_dir = link_sample_tables(sample_dir, tmp_path / "data")
    checkpoint_dir = tmp_path / "shared"
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {CHECKPOINT_SETTING: str(checkpoint_dir)}):
            expected = acquire_properties(spark, data_dir).toArrow()
            Path(table_path(data_dir, PROPERTIES)).unlink()
            assert_same_table(acquire_properties(spark, data_dir), expected)
    assert len(list(checkpoint_dir.glob("acquired-homes-*/*/attempt-*"))) == 1


def test_basic_wrangling_raises_when_required_column_is_pruned(
    spark, sample_dir, tmp_path
):
    data_dir = link_sample_tables(sample_dir, tmp_path / "data", but=[PROPERTIES])
    properties = pq.read_table(table_path(sample_dir, PROPERTIES)).drop_columns(
        "yearbuilt"
    )
    write_table(properties, data_dir, PROPERTIES)
    with pytest.raises(MissingColumnError, match="the plain recipe .* yearbuilt"):
        wrangling.wrangle_properties_basic(spark, data_dir)
