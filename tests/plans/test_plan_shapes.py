"""Test the scans and shuffles in physical plans, which determine performance on large tables."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from prepkit.plans import (
    acquisition,
    estimate_error,
    roll_outliers,
    roll_sampling,
    segments,
)
from prepkit.sources.catalog import PROPERTIES, TRANSACTIONS, table_path
from prepkit.workspace import settings
from tests.datasets import write_table
from tests.support import FORCE_SHUFFLE_SETTINGS, get_final_plan, to_pandas


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)", plan)))
    )


def test_acquisition_pushes_down_filters_and_shuffles_wide_rows_once(spark, sample_dir):
    with settings(
        spark, {**FORCE_SHUFFLE_SETTINGS, "spark.sql.maxMetadataStringLength": 1_000}
    ):
        plan = get_final_plan(acquisition.select_homes(spark, sample_dir))
    assert "GreaterThanOrEqual(transactiondate,2017-01-01)" in plan
    assert "In(propertylandusetypeid, [" in plan
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (7, 1)


def test_report_prunes_columns_and_avoids_python_udfs(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_final_plan(
            estimate_error.age_error_correlation_by_zip(spark, sample_dir)
        )
    assert set(re.findall(r"IsNotNull\((\w+)\)", plan)) == get_scanned_columns(plan)
    assert get_scanned_columns(plan) == {
        "parcelid",
        "logerror",
        "regionidzip",
        "yearbuilt",
    }
    assert not re.search("Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "report",
    [
        roll_outliers.flag_outliers,
        roll_sampling.split_three_way,
        segments.segment_customers,
    ],
)
def test_fitted_transforms_avoid_shuffles_joins_and_udfs(spark, sample_dir, report):
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_final_plan(report(spark, sample_dir))
    )


def test_skewed_join_key_does_not_materialize_all_pairs(spark, sample_dir, tmp_path):
    zeros = np.zeros(100_000, dtype=int)
    homes, sales = (
        pq.read_table(table_path(sample_dir, n)) for n in (PROPERTIES, TRANSACTIONS)
    )
    homes = (
        homes.select(["id", "parcelid", "fips", "bedroomcnt"])
        .drop_null()
        .sort_by("fips")
    )
    sales = sales.drop_null().sort_by("logerror")
    for name, rows in ((PROPERTIES, homes), (TRANSACTIONS, sales)):
        write_table(rows.take(zeros).set_column(1, "parcelid", [zeros]), tmp_path, name)
    for report in (
        estimate_error.error_by_county_bedrooms,
        estimate_error.error_box_stats,
    ):
        assert to_pandas(report(spark, str(tmp_path))).n.tolist() == [10**10]
