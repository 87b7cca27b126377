"""Skew-aware row selection and numbering per key. A hot key is never collected into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    max_by,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
)

from prepkit.functions.columns import col, quote_all
from prepkit.operators.joins import GroupFacts, HotKeys
from prepkit.operators.missing import complete_cases
from prepkit.workspace import materialize


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    count_as: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows with the latest ``time`` for each key, including ties.

    Rows with a missing key or time are dropped. ``count_as`` names an extra column with the number
    of rows kept for the key. Non-skewed keys use a single window. Rows with hot keys are not
    shuffled: their few maximum times are aggregated and broadcast-joined back. Pass ``hot`` to
    reuse hot keys already detected for the same ``keys``.
    """
    valid_df = complete_cases(df, [*keys, time])
    hot = HotKeys.find(valid_df, keys) if hot is None else hot
    key_window = Window.partitionBy(*quote_all(keys))
    latest_df = (
        valid_df.where(~hot.holds_row())
        .withColumn("_rank", rank().over(key_window.orderBy(col(time).desc())))
        .where("_rank = 1")
        .drop("_rank")
        .withColumn("_ties", count("*").over(key_window))
    )
    if hot:
        hot_df = valid_df.where(hot.holds_row())
        max_times_df = (
            hot_df.groupBy(*quote_all([*keys, time]))
            .agg(count("*").alias("_ties"))
            .groupBy(*quote_all(keys))
            .agg(
                F.max(col(time)).alias(time), max_by("_ties", col(time)).alias("_ties")
            )
        )
        latest_df = latest_df.unionByName(
            hot_df.join(broadcast(max_times_df), [*keys, time])
        )
    return (
        latest_df.withColumnRenamed("_ties", count_as)
        if count_as
        else latest_df.drop("_ties")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``. Missing keys are dropped.

    Spark also applies the window limit before the shuffle, so each task emits at most one row per
    key, even for skewed keys.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*quote_all(keys)).orderBy(*order)
    )
    return (
        complete_cases(df, keys)
        .withColumn("_place", row_number)
        .where("_place = 1")
        .drop("_place")
    )


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add each row's one-based ``position`` in its group and the group size, ``group_rows``.

    Non-skewed groups are numbered with a window; hot groups are range-partitioned across tasks.
    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    valid_df = complete_cases(df, by)
    hot = HotKeys.find(valid_df, by)
    if not hot:
        return _row_number_by_window(valid_df, by, order)
    return _row_number_by_window(
        valid_df.where(~hot.holds_row()), by, order
    ).unionByName(
        _row_number_by_range_partition(valid_df.where(hot.holds_row()), by, order)
    )


def _row_number_by_window(
    df: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    ordered_window = Window.partitionBy(*quote_all(by)).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("bigint"),
            "group_rows": count("*").over(unbounded_window),
        }
    )


def _row_number_by_range_partition(
    df: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Number rows within evenly sized range partitions, offset by the rows in earlier ones."""
    sort_key = [*quote_all(by), *order]
    # A materialized row ID acts as a tiebreaker, so even identical rows spread across partitions.
    # The second checkpoint pins the partition boundaries, which Spark would resample on each use.
    partitioned_df = materialize(
        materialize(df.withColumn("_origin", monotonically_increasing_id()))
        .repartitionByRange(*sort_key, "_origin")
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*quote_all(by))
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
    offsets_df = (
        partitioned_df.groupBy(*quote_all(by), "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .withColumns(
            {"_before": rows_before, "group_rows": F.sum("_rows").over(group_window)}
        )
    )
    joined_df = GroupFacts.compute(offsets_df, [*by, "_slice"]).attach_to(
        partitioned_df
    )
    return joined_df.selectExpr(
        *quote_all(df.columns),
        "_before + (_serial - _first) + 1 AS position",
        "group_rows",
    )
