"""Tests for IQR outlier fences, box plot statistics and iterative trimming."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation

from prepkit.operators import outliers, trimming
from prepkit.operators.outliers import Fence, Fences
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def measures(table):
    rows = [
        (1, 1, 1),
        (2, 2, 2),
        (3, 3, 3),
        (4, 4, 4),
        (5, 100, 7),
        (6, math.nan, None),
    ]
    return table(rows, "id int, `far.out` double, edge int").selectExpr(
        "*", "int(NULL) AS none"
    )


@pytest.fixture(scope="module")
def fences(measures):
    return Fences.fit(measures, ["far.out", "edge", "none"])


def test_reports_fences_and_outlier_counts(measures, fences):
    assert fences.by_column["none"] == Fence()
    assert fences.report(measures).collect() == [
        ("far.out", 2.0, 4.0, -1.0, 7.0, 0, 1),
        ("edge", 2.0, 4.0, -1.0, 7.0, 0, 0),
        ("none", None, None, None, None, 0, 0),
    ]


def test_boundary_and_missing_values_are_not_outliers(measures, fences):
    flagged_df = fences.flag(measures).select("id", "is_outlier", "outlier_columns")
    assert collect_sorted_rows(flagged_df.where("id >= 4")) == [
        (4, False, ""),
        (5, True, "far.out"),
        (6, False, ""),
    ]
    observation = Observation()
    assert [row.id for row in fences.remove(measures, observation).collect()] == [
        1,
        2,
        3,
        4,
        6,
    ]
    assert observation.get == {"num_rows": 6, "num_outliers": 1}
    assert fences.tally(measures).collect() == [(6, 1)]


def test_upper_excess_is_zero_below_fence_and_null_if_missing(measures, fences):
    excess_df = fences.add_upper_excess(measures)
    assert [row["far.out_upper_outliers"] for row in excess_df.collect()] == [
        0,
        0,
        0,
        0,
        93,
        None,
    ]
    assert collect_sorted_rows(outliers.describe_excesses(excess_df))[:2] == [
        ("edge_upper_outliers", 0, *[None] * 7),
        ("far.out_upper_outliers", 1, 93.0, None, *[93.0] * 5),
    ]


def test_fences_are_per_group_and_whiskers_are_observed_values(table):
    values_by_group = {
        "a": [1, 2, 3, 4, 100],
        "b": [-50, 100, 100, 100, 100],
        "c": [9],
        None: [1e9],
    }
    df = table(
        [(g, x) for g, xs in values_by_group.items() for x in [*xs, None]],
        "g string, x double",
    )
    assert collect_sorted_rows(outliers.group_outliers(df, "x", ["g"])) == [
        ("a", 100.0, -1.0, 7.0, "high"),
        ("b", -50.0, 100.0, 100.0, "low"),
    ]
    assert collect_sorted_rows(outliers.box_stats(df, "x", ["g"])) == [
        ("a", 5, 2, 3, 4, 1, 4, 1),
        ("b", 5, 100, 100, 100, 100, 100, 1),
        ("c", 1, 9, 9, 9, 9, 9, 0),
    ]


def trim_by_brute_force(values: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    steps = []
    while len(values) and (not steps or steps[-1][-1]):
        q1, q3 = np.quantile(values, [0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        inlier_mask = (values >= lower) & (values <= upper)
        steps.append((len(steps) + 1, len(values), lower, upper, (~inlier_mask).sum()))
        values = values[inlier_mask]
    return steps, values


@pytest.mark.parametrize(
    "make",
    [
        lambda rng: rng.standard_cauchy(20_000),
        lambda rng: 1e9 + rng.laplace(size=20_000).round(1),
        lambda rng: 1.5 ** np.arange(200),
        lambda rng: np.array([5.0] * 10 + [6.0, np.nan]),
        lambda rng: np.array([np.nan]),
    ],
    ids=[
        "heavy tails",
        "ties far from zero",
        "many steps",
        "nearly constant",
        "no values",
    ],
)
def test_trimming_matches_brute_force(spark, monkeypatch, make):
    monkeypatch.setattr(trimming, "PARTS_PER_CELL", 32)
    values = make(np.random.default_rng(4))
    result = trimming.trim_until_stable(
        spark.createDataFrame(pa.table({"x": values})), "x"
    )
    expected_steps, expected_remaining = trim_by_brute_force(values[~np.isnan(values)])
    np.testing.assert_allclose(
        collect_sorted_rows(result.steps), expected_steps, rtol=1e-12
    )
    np.testing.assert_array_equal(
        np.sort(result.remaining.toArrow()["x"]), np.sort(expected_remaining)
    )
