"""Tests for sampling, train/validation/test splits and one-hot encoding."""

import math

import numpy as np
import pytest

from prepkit.operators import sampling
from prepkit.operators.encoding import OneHotEncoder
from prepkit.operators.sampling import (
    exact_split,
    sample_join,
    sample_rows,
    stable_split,
)
from tests.datasets import EDGE_CASE_TEXTS
from tests.support import get_final_plan, collect_sorted_rows, to_pandas


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(50_000)
    sample = collect_sorted_rows(sample_rows(df, 1_000, ["id"]))
    assert len(set(sample)) == 1_000
    assert np.mean(sample) == pytest.approx(25_000, rel=0.08)
    assert collect_sorted_rows(sample_rows(df.repartition(5), 1_000, ["id"])) == sample
    assert (
        len(
            set(collect_sorted_rows(sample_rows(df, 1_000, ["id"], seed=1)))
            & set(sample)
        )
        < 50
    )
    assert sample_rows(spark.range(7), 1_000, ["id"]).count() == 7


def test_sample_is_unchanged_when_prefilter_leaves_too_few_rows(spark, monkeypatch):
    expected = collect_sorted_rows(sample_rows(spark.range(50_000), 1_000, ["id"]))
    monkeypatch.setattr(sampling, "SPARE_FACTOR", 0)
    assert (
        collect_sorted_rows(sample_rows(spark.range(50_000), 1_000, ["id"])) == expected
    )


def test_join_too_large_to_materialize_is_sampled_uniformly(spark):
    """Join keys 0 and 1 produce 4e9 and 12e9 rows; key 2 is unmatched."""
    left = spark.range(300_000).selectExpr("id AS a", "id % 3 AS k")
    right = spark.range(160_000).selectExpr("id AS b", "least(id % 4, 1) AS k")
    sample = to_pandas(
        sample_join(left, right, ["k"], 1_000, ("a", "b")), ["a", "b"]
    ).reset_index()
    assert len(sample) == 1_000
    assert (sample.k == sample.a % 3).all() and (
        sample.k == (sample.b % 4).clip(upper=1)
    ).all()
    assert sample.mean().tolist() == pytest.approx([150_000, 80_000, 0.75], rel=0.08)
    small_sample = sample_join(
        left.where("a < 6"), right.where("b < 4"), ["k"], 1_000, ("a", "b")
    )
    assert small_sample.count() == 8


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (11, (5, 3, 3)),
        (200, (112, 48, 40)),
        (1_500, (840, 360, 300)),
    ],
)
def test_split_sizes_are_exact(spark, n, sizes):
    shapes = to_pandas(exact_split(spark.range(n), ["id"]).shapes(), "split")
    assert tuple(shapes.num_rows[list(sampling.SPLITS)]) == sizes
    assert set(shapes.num_columns) == {1}


def test_split_assignment_is_independent_of_partitioning_and_search_depth(
    spark, monkeypatch
):
    df = spark.range(20_000).selectExpr("id % 100 AS a", "string(id div 100) AS b")
    split = exact_split(df, ["a", "b"])
    assert "Exchange" not in get_final_plan(split.rows)
    monkeypatch.setattr(sampling, "BITS_PER_SCAN", 4)
    assert collect_sorted_rows(
        exact_split(df.repartition(3), ["a", "b"]).rows
    ) == collect_sorted_rows(split.rows)
    subsets = [
        collect_sorted_rows(subset)
        for subset in (split.train, split.validate, split.test)
    ]
    assert list(map(len, subsets)) == [11_200, 4_800, 4_000]
    assert sorted(sum(subsets, [])) == collect_sorted_rows(df)


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    small_df, large_df = (
        stable_split(spark.range(n), ["id"]).rows for n in (1_000, 20_000)
    )
    assert collect_sorted_rows(small_df) == collect_sorted_rows(
        large_df.where("id < 1000")
    )
    sizes = dict(large_df.groupBy("split").count().collect())
    for name, p in {"train": 0.56, "validate": 0.24, "test": 0.2}.items():
        assert abs(sizes[name] - 20_000 * p) < 5 * math.sqrt(20_000 * p * (1 - p))


def test_one_hot_encodes_null_and_unseen_values_as_zeros(table):
    encoder = OneHotEncoder.fit(table([("b",), ("a",), (None,)], "g string"), ["g"])
    encoded = encoder.transform(
        table(enumerate(["b", "a", None, "new"]), "id int, g string")
    )
    assert encoded.columns == ["id", "g_a", "g_b"]
    assert collect_sorted_rows(encoded) == [(0, 0, 1), (1, 1, 0), (2, 0, 0), (3, 0, 0)]


def test_one_hot_supports_levels_that_differ_only_by_case(spark, table):
    df = table(zip(["Male", "MALE", "Male_2"]), "g string")
    encoder = OneHotEncoder.fit(df, ["g"])
    encoded = encoder.transform(df)
    assert encoded.columns == ["g_MALE", "g_Male", "g_Male_2"]
    assert encoded.select(*encoded.columns).collect() == [
        (0, 1, 0),
        (1, 0, 0),
        (0, 0, 1),
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_one_hot_supports_arbitrary_strings_as_levels(table):
    df = table(zip(sorted(EDGE_CASE_TEXTS)), "g string")
    encoded = OneHotEncoder.fit(df, ["g"]).transform(df)
    assert encoded.columns == [f"g_{text}" for text in sorted(EDGE_CASE_TEXTS)]
    np.testing.assert_array_equal(encoded.collect(), np.eye(len(EDGE_CASE_TEXTS)))


def test_indicator_limit_applies_only_to_wide_format(spark):
    df = spark.range(10).selectExpr("string(id) AS g")
    encoder = OneHotEncoder.fit(df, ["g"])
    assert collect_sorted_rows(encoder.name_indicators(df)) == [
        (str(n), f"g_{n}") for n in range(10)
    ]
    with pytest.raises(ValueError, match="over 9 indicator columns"):
        encoder.transform(df, max_indicators=9)
