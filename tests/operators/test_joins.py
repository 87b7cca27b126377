"""Tests for salted joins, per-group aggregate joins and code lookups."""

import pytest
from pyspark.sql.functions import spark_partition_id

from prepkit.operators import joins
from prepkit.operators.joins import GroupFacts, HotKeys, decode_codes, skew_join
from prepkit.workspace import settings
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_table,
    get_final_plan,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows where a third share one join key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END AS `the key`"
    )
    return spark.range(60_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def partners(spark):
    return spark.range(30_000).selectExpr("int(id / 2) AS `the key`", "id AS partner")


def test_detects_hot_keys_including_null(skewed):
    hot_keys = HotKeys.find(skewed, ["the key"])
    assert collect_sorted_rows(
        skewed.where(hot_keys.holds_row()).select("`the key`").distinct()
    ) == [(None,), (7,)]


def test_skips_salting_without_hot_keys(spark, partners):
    assert not HotKeys.find(partners, ["the key"])
    assert "_left" not in get_final_plan(
        skew_join(spark.range(10), spark.range(5), ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_across_key_types(skewed, partners, how):
    expected_df = skewed.join(partners, "the key", how)
    assert_same_table(
        skew_join(skewed, partners, ["the key"], how), expected_df.toArrow()
    )


def test_salting_distributes_hot_key_across_all_partitions(spark, skewed, partners):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = skew_join(skewed.drop("id"), partners, ["the key"], "left")
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_salts_hot_keys_on_both_sides(spark):
    """Key 0 is hot on the left, key 1 on the right, and key 2 on both."""

    def make_skewed_df(hot_key: int):
        key_expr = (
            f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 300 = 2 THEN 2 ELSE id END"
        )
        return spark.range(1, 30_001, numPartitions=8).selectExpr(
            f"{key_expr} % 29999 AS k"
        )

    left, right = make_skewed_df(0), make_skewed_df(1)
    with settings(spark, {joins.HOT_KEY_ROWS_CONF: 25}):
        hot_keys_by_side = HotKeys.find_each([left, right], ["k"])
    assert [len(hot_keys.shares) for hot_keys in hot_keys_by_side] == [2, 2]
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = skew_join(left, right, ["k"], "inner", *hot_keys_by_side)
        key_partitions_df = (
            joined_df.select("k", spark_partition_id()).where("k < 3").distinct()
        )
        assert (
            min(row[1] for row in key_partitions_df.groupBy("k").count().collect()) >= 4
        )
    assert_same_table(joined_df, left.join(right, "k").toArrow())
    with pytest.raises(ValueError, match="only an inner join"):
        skew_join(left, right, ["k"], "left", *hot_keys_by_side)


def test_detects_hot_keys_independently_per_table(spark):
    left = spark.range(1_100 * 50).selectExpr("id % 1100 AS k")
    right = spark.range(5 * 30).selectExpr("-1 - id % 5 AS k")
    with settings(spark, {joins.HOT_KEY_ROWS_CONF: 25}):
        assert [
            len(hot_keys.shares) for hot_keys in HotKeys.find_each([left, right], ["k"])
        ] == [1_100, 5]


@pytest.mark.parametrize(
    ("rows", "value"), [(8_000, "id"), (8_000, "0"), (3_000, "id")]
)
def test_hot_key_in_single_input_partition_is_distributed_evenly(spark, rows, value):
    """Cover distinct and duplicate rows. At 3,000 rows per side, only join output size makes the key hot."""
    df = spark.range(80_000, numPartitions=8).selectExpr(
        f"greatest(id, {rows - 1})", value
    )
    left, right = df.toDF("k", "a"), df.toDF("k", "b")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = skew_join(
            left, right, ["k"], "inner", *HotKeys.find_each([left, right], ["k"])
        )
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == rows * rows + 80_000 - rows
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 8


@pytest.mark.parametrize(("limit", "is_small"), [(30_000, True), (29_999, False)])
def test_group_facts_are_broadcast_only_within_row_limit(
    spark, skewed, partners, monkeypatch, limit, is_small
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = GroupFacts.compute(partners, ["the key"]).attach_to(skewed)
        assert ("BroadcastHashJoin [the key" in get_final_plan(joined_df)) == is_small
    assert_same_table(joined_df, skewed.join(partners, "the key").toArrow())


def test_group_facts_with_few_large_rows_are_not_broadcast(spark):
    long_text_df = spark.range(10).selectExpr("id", "repeat('x', 1000000) AS text")
    assert not GroupFacts.compute(long_text_df, ["id"]).is_small


def test_decode_codes_keeps_rows_with_unknown_or_null_codes(table):
    df = table([(1, 1), (2, 9), (9, 9), (None, None)], "a int, b int")
    lookups = {
        "first": table([(1, "None"), (2, None)], "a int, text string"),
        "second": table([(1, "one")], "b int, text string"),
    }
    assert collect_sorted_rows(
        decode_codes(df, lookups, count_unknown_as="unknown")
    ) == [
        (None, None, None, None, 0),
        (1, 1, "None", "one", 0),
        (2, 9, None, None, 1),
        (9, 9, None, None, 2),
    ]
