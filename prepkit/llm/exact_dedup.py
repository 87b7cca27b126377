"""Exact deduplication by progressive refinement, using only built-in Spark SQL functions.

Documents are grouped by length, then the remaining candidates by a prefix hash. Only those that
still share a group are normalised and hashed in full. Grouping shuffles hashes rather than texts,
and every step uses partial aggregation, so a text may have any number of duplicates.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    xxhash64,
)

from prepkit.functions.columns import col, unique_column_name, quote_all
from prepkit.llm.frames import (
    FILTER_BITS,
    KeyFilter,
    deduplicate_by_key,
    materialize_aggregate,
    text_or_empty,
)

PREFIX_CHARS = 256


class _DuplicateGroups(NamedTuple):
    """The result of grouping documents by text.

    ``alone`` holds the rows that the prefilters proved unique. ``grouped`` holds the other rows,
    with their group's statistics in the column named by ``group``. ``groups`` has a row per group.
    """

    alone: DataFrame
    grouped: DataFrame
    group: str
    groups: DataFrame


def text_digest(text_column: str) -> Column:
    """Return the SHA-256 hex digest of the ASCII-lowercased text, used as the deduplication key."""
    return sha2(_ascii_lower(text_or_empty(text_column)), 256)


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the largest id of each duplicate group.

    Texts are duplicates if they match after ASCII lowercasing; null and empty texts form one group.
    ``group_size`` counts all rows, including repeated ones, and every row whose id equals its
    group's ``keep_id`` is marked ``kept``. A null id is kept only if the group has no non-null id.

    The candidate keys from each stage are broadcast as a bitmap of at most ``filter_bits`` bits. An
    undersized bitmap sends more unique documents to the full hash, but never changes the result.
    """
    unique_df, grouped_df, group_column, _ = _find_duplicate_groups(
        docs, id_column, text_column, filter_bits
    )

    def add_dedup_columns(
        df: DataFrame, keep_id: Column, group_size: Column
    ) -> DataFrame:
        is_kept = col(id_column).eqNullSafe(keep_id)
        return df.withColumns(
            {"keep_id": keep_id, "group_size": group_size, "kept": is_kept}
        ).drop(group_column)

    return add_dedup_columns(
        unique_df, col(id_column), lit(1).cast("bigint")
    ).unionByName(
        add_dedup_columns(
            grouped_df, col(group_column)["keep_id"], col(group_column)["size"]
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Return exactly one unmodified row per group found by :func:`mark_exact_duplicates`.

    Only rows that tie on their group's ``keep_id`` are shuffled again to break the tie.
    """
    unique_df, grouped_df, group_column, groups_df = _find_duplicate_groups(
        docs, id_column, text_column, filter_bits
    )
    retained_df = grouped_df.where(
        col(id_column).eqNullSafe(col(group_column)["keep_id"])
    )
    is_tied = col(group_column)["winners"] > 1
    if not groups_df.where(is_tied).isEmpty():
        retained_df = retained_df.where(~is_tied).unionByName(
            deduplicate_by_key(retained_df.where(is_tied), group_column)
        )
    return unique_df.unionByName(retained_df.drop(group_column))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _find_duplicate_groups(
    docs: DataFrame, id_column: str, text_column: str, filter_bits: int
) -> _DuplicateGroups:
    candidate_column = unique_column_name(docs, "alive")
    match_column = unique_column_name(docs, "passes")
    digest_column = unique_column_name(docs, "digest")
    group_column = unique_column_name(docs, "group")
    text = text_or_empty(text_column)
    length = octet_length(text).cast("bigint")
    prefix_hash = xxhash64(length, _ascii_lower(substring(text, 1, PREFIX_CHARS)))

    flagged_df = docs.withColumn(candidate_column, lit(True))
    for key in (length, prefix_hash):
        duplicate_keys_df = (
            flagged_df.where(candidate_column)
            .groupBy(key.alias("key"))
            .count()
            .where("count > 1")
        )
        flagged_df = KeyFilter.of(duplicate_keys_df, F.col("key"), filter_bits).flag(
            flagged_df, key, match_column
        )
        flagged_df = flagged_df.withColumn(
            candidate_column, col(candidate_column) & col(match_column)
        ).drop(match_column)

    candidates_df = flagged_df.where(col(candidate_column)).withColumn(
        digest_column, text_digest(text_column)
    )
    id_counts_df = candidates_df.groupBy(
        digest_column, col(id_column).alias("id")
    ).count()
    group_stats = struct(
        digest_column,
        F.max("id").alias("keep_id"),
        F.sum("count").alias("size"),
        F.max(struct("id", "count"))["count"].alias("winners"),
    )
    groups_df = materialize_aggregate(
        id_counts_df.groupBy(digest_column).agg(group_stats.alias(group_column)),
        "equal-texts",
    )
    columns = quote_all(docs.columns)
    grouped_df = candidates_df.join(groups_df, digest_column, "left").select(
        *columns, group_column
    )
    return _DuplicateGroups(
        flagged_df.where(~col(candidate_column)).select(*columns),
        grouped_df,
        group_column,
        groups_df,
    )
