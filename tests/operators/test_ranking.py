"""Tests for latest and first rows per key, row numbering and deduplication."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    count,
    desc,
    desc_nulls_first,
    row_number,
    spark_partition_id,
)

from prepkit.operators import joins
from prepkit.operators.duplicates import (
    drop_duplicates,
    find_duplicate_keys,
    filter_new_rows,
)
from prepkit.operators.ranking import first_per_key, latest_per_key, number_rows
from prepkit.workspace import settings
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_table,
    get_final_plan,
    collect_sorted_rows,
)


@pytest.fixture
def events(spark):
    """Return skewed data with many small keys and two hot keys, one with only identical rows."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE nullif(id % 5000, 2) END AS key",
        "if(id % 3 = 0, 5, nullif(id % 7, 3)) AS day",
    )


def test_latest_keeps_ties_and_ignores_null_keys_and_timestamps(table):
    rows = [
        (1, 1, "a"),
        (1, 6, "b"),
        (1, 6, "b"),
        (1, None, "c"),
        (2, None, "d"),
        (None, 9, "e"),
    ]
    latest_df = latest_per_key(
        table(rows, "k int, t int, v string"), ["k"], "t", count_as="ties"
    )
    assert collect_sorted_rows(latest_df) == [(1, 6, "b", 2)] * 2


def test_latest_with_hot_keys_matches_window_function(events):
    expected = (
        events.dropna()
        .withColumn("newest", F.max("day").over(Window.partitionBy("key")))
        .where("day = newest")
        .select("key", "day", count("*").over(Window.partitionBy("key")).alias("ties"))
    )
    assert_same_table(
        latest_per_key(events, ["key"], "day", count_as="ties"), expected.toArrow()
    )


def test_first_per_key_reduces_before_the_shuffle(events):
    first_df = first_per_key(events, ["key"], [desc("day")])
    assert collect_sorted_rows(first_df) == collect_sorted_rows(
        events.dropna(subset="key").groupBy("key").max("day")
    )
    pre_shuffle_plan = get_final_plan(first_df).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("least_share", [0.3, joins.LEAST_HOT_SHARE])
def test_number_rows_matches_window_function(events, monkeypatch, least_share):
    monkeypatch.setattr(joins, "LEAST_HOT_SHARE", least_share)
    order = [desc_nulls_first("day")]
    expected = events.dropna(subset="key").withColumns(
        {
            "position": row_number()
            .over(Window.partitionBy("key").orderBy(order))
            .cast("long"),
            "group_rows": count("*").over(Window.partitionBy("key")),
        }
    )
    assert_same_table(number_rows(events, ["key"], order), expected.toArrow())


@pytest.mark.parametrize("operator", [latest_per_key, number_rows])
def test_identical_hot_key_rows_are_spread_across_partitions(spark, events, operator):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        result = operator(
            events, ["key"], "day" if operator is latest_per_key else [asc("day")]
        )
        hot_key_df = result.withColumn("task", spark_partition_id()).where("key = -1")
        assert (
            hot_key_df.groupBy("task").count().agg(F.max("count")).first()[0] <= 10_000
        )


def test_results_are_deterministic_after_shuffle_output_loss(spark, events):
    lookup_df = spark.range(-2, 5).selectExpr("id AS key", "id * 2 AS twice")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        numbered_df = number_rows(
            joins.skew_join(events, lookup_df, ["key"]), ["key"], [asc("day")]
        )
        expected = collect_sorted_rows(numbered_df)
        env = spark._jvm.org.apache.spark.SparkEnv.get()
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        assert collect_sorted_rows(numbered_df) == expected


def test_drop_duplicates_keeps_lowest_key_and_treats_nan_as_null(table):
    rows = [
        (7, "a", None),
        (3, "a", float("nan")),
        (5, "A", None),
        (6, "", 0.0),
        (8, None, 0.0),
    ]
    deduped_df = drop_duplicates(
        table(rows, "id int, `a.b` string, x double"), "id", count_as="copies"
    )
    assert collect_sorted_rows(deduped_df) == [
        (3, "a", None, 2),
        (5, "A", None, 1),
        (6, "", 0.0, 1),
        (8, None, 0.0, 1),
    ]


def test_find_duplicate_keys_flags_the_last_row(table):
    df = table([(1, 9), (1, 4), (2, 1), (None, 1), (None, 2)], "k int, t int")
    actual = collect_sorted_rows(find_duplicate_keys(df, ["k"], [asc("t")]))
    assert actual == [(1, 4, 1, 2, False), (1, 9, 2, 2, True)]


def test_filter_new_rows_drops_existing_keys_and_duplicates(table):
    existing_df = table([(1, "a"), (3, "c"), (9, "z")], "id int, v string")
    batch_df = table([(2, "b"), (2, "b"), (3, "c"), (4, None)], "id int, v string")
    assert collect_sorted_rows(filter_new_rows(batch_df, existing_df, "id")) == [
        (2, "b"),
        (4, None),
    ]
    assert (
        collect_sorted_rows(filter_new_rows(batch_df.limit(0), existing_df, "id")) == []
    )
