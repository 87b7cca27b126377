"""Removing and listing repeated rows."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from prepkit.functions.columns import col, columns_except, quote, quote_all
from prepkit.operators.missing import normalize_missing
from prepkit.operators.ranking import number_rows

_KEY_BUCKETS = 4_096
_MAX_KEY_RANGES = 32


def drop_duplicates(df: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """Merge rows that are equal in everything but ``key`` into one, which keeps the lowest key.

    Missing values equal each other. ``count_as`` names a further column with the number of rows
    merged. Copies are merged within each task before the shuffle, however many there are.
    """
    counts = [count("*").alias(count_as)] if count_as else []
    merged = (
        normalize_missing(df)
        .groupBy(*quote_all(columns_except(df, [key])))
        .agg(F.min(col(key)).alias(key), *counts)
    )
    return merged.selectExpr(
        *quote_all([*df.columns, *columns_except(merged, df.columns)])
    )


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """A test on the integer ``key`` that all of ``rows`` pass: a few ranges, parted at wide gaps.

    It reaches the scan, so of a table that is stored in key order only the parts near ``rows`` are
    read, even if a few of their keys lie far from the others.
    """
    extremes = F.min(col(key)), F.max(col(key))
    low, high = rows.agg(*extremes).first()
    if low is None:
        return lit(False)
    cell = expr(f"{quote(key)} DIV {(high - low) // _KEY_BUCKETS + 1}")
    cells = sorted(
        row[1:] for row in rows.groupBy(cell).agg(*extremes).dropna().collect()
    )
    widest_first = sorted(
        range(1, len(cells)), key=lambda at: cells[at - 1][1] - cells[at][0]
    )
    bounds = [0, *sorted(widest_first[: _MAX_KEY_RANGES - 1]), len(cells)]
    ranges = [(cells[first][0], cells[end - 1][1]) for first, end in pairwise(bounds)]
    return expr(
        " OR ".join(f"{quote(key)} >= {a} AND {quote(key)} <= {b}" for a, b in ranges)
    )


def filter_new_rows(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """One copy of each of ``rows`` whose integer ``key`` is not ``stored``. Equal keys mean copies.

    Only stored keys near the new ones are read. Where keys grow with time, the statistics of its
    files rule out nearly all of a large table.
    """
    fresh = rows.distinct()
    nearby = stored.select(col(key)).where(build_key_range_filter(rows, key))
    return fresh.join(nearby.join(fresh, key, "left_semi"), key, "left_anti")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """The rows whose key occurs more than once, with ``position``, ``group_rows`` and ``is_last``.

    The rows that are not last are those that keeping only the last one per key would drop.
    """
    return (
        number_rows(df, keys, order)
        .where("group_rows > 1")
        .withColumn("is_last", F.col("position") == F.col("group_rows"))
    )
