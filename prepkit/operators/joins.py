"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, pmod, struct
from pyspark.sql.types import StructField

from prepkit.functions.columns import col, quote, quote_all
from prepkit.functions.draws import DEFAULT_SEED, row_hash
from prepkit.operators.reshape import union_tables
from prepkit.workspace import local_table, materialize

HOT_KEY_ROWS_CONF = "spark.prepkit.hotKeyRows"
HOT_KEY_ROWS = 5_000
# A key with less than this share of a table is never hot, which bounds the number of hot keys.
LEAST_HOT_SHARE = 1e-5
# A computed table is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = 20_000
BROADCAST_BYTES = 8 * 1024**2
# Expected number of sampled rows for a key at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 25
# Salts are hash-partitioned, so several per task are needed to spread the load evenly.
_SALTS_PER_TASK = 16

JoinType = Literal["inner", "left", "left_semi"]


@dataclass(frozen=True)
class HotKeys:
    """The hashes and workload shares of keys with too many rows for a single task.

    Hot keys only affect how work is distributed: false positives and false negatives never change
    the result.
    """

    fields: tuple[StructField, ...]
    shares: Mapping[int, float]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Sample ``df`` to find keys with roughly ``spark.prepkit.hotKeyRows`` rows or more."""
        return cls.find_each([df], keys)[0]

    @classmethod
    def find_each(
        cls, tables: Sequence[DataFrame], keys: Sequence[str]
    ) -> list["HotKeys"]:
        """Find the hot keys of each of several tables that will be joined on ``keys``.

        A key that is below the threshold in every table but has a large join fan-out is marked hot
        in the table where it has the most rows.
        """
        min_rows = int(
            tables[0].sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS))
        )
        empty = cls(tuple(tables[0].schema[key] for key in keys), {})
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / min_rows)
        min_hits = min(min_rows, _HOT_KEY_SAMPLE_HITS)
        samples = [
            df.sample(fraction, DEFAULT_SEED + n).selectExpr(
                f"{n} origin", f"{empty.hash_sql} hash"
            )
            for n, df in enumerate(tables)
        ]
        count_cols = [f"in_{n}" for n in range(len(tables))]
        key_counts_df = (
            union_tables(*samples)
            .groupBy("hash")
            .agg(
                *(
                    expr(f"double(count_if(origin = {n})) {c}")
                    for n, c in enumerate(count_cols)
                )
            )
            .selectExpr("*", f"{' * '.join(count_cols)} AS pairs")
        )
        load_cols = [*count_cols, "pairs"]
        totals = key_counts_df.agg(
            struct(*(F.sum(c).alias(c) for c in load_cols))
        ).scalar()
        *row_shares, pair_share = [
            f"if({x} >= greatest({min_hits}, {LEAST_HOT_SHARE} * total.{x}), {x} / total.{x}, 0)"
            for x in load_cols
        ]
        max_count = f"array_max(array({', '.join(count_cols)}))"
        share_exprs = [
            f"greatest({s}, if({c} = {max_count}, {pair_share}, 0))"
            for c, s in zip(count_cols, row_shares)
        ]
        shares_df = key_counts_df.withColumn("total", totals).selectExpr(
            "hash", f"array({', '.join(share_exprs)}) own"
        )
        hot_key_rows = shares_df.where("array_max(own) > 0").collect()
        return [
            replace(
                empty,
                shares={row.hash: row.own[n] for row in hot_key_rows if row.own[n]},
            )
            for n in range(len(tables))
        ]

    def __bool__(self) -> bool:
        return bool(self.shares)

    def holds_row(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.shares)
        return expr(f"{self.hash_sql} IN ({hashes_sql})" if hashes_sql else "false")

    @property
    def hash_sql(self) -> str:
        """SQL for a row's key hash, consistent across tables whose key types differ in width."""
        keys = [
            f"try_cast({quote(f.name)} AS {f.dataType.simpleString()})"
            for f in self.fields
        ]
        return f"xxhash64({', '.join(keys)})"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    hot: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Run a salted equi-join, giving each hot key a number of salts proportional to its share.

    Only the matching rows on the other side are replicated, once per salt. ``hot`` holds the hot
    keys of ``left`` and is detected by sampling if omitted. Inner joins also accept ``hot_right``;
    a key that is hot on both sides is salted on both, forming a square grid of salts.
    """
    if hot_right and how != "inner":
        raise ValueError("only an inner join can copy the rows of its left side")
    hot = HotKeys.find(left, on) if hot is None else hot
    if not hot and not hot_right:
        return left.join(right, list(on), how)
    spark = left.sparkSession
    shares_by_side = (hot.shares, hot_right.shares if hot_right else {})
    salt_budget = _SALTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def get_salt_counts(key_hash: int) -> tuple[int, int, int]:
        shares = [side[key_hash] for side in shares_by_side if key_hash in side]
        salts_per_side = math.ceil((1 + salt_budget * max(shares)) ** (1 / len(shares)))
        return key_hash, *(
            salts_per_side if key_hash in side else 1 for side in shares_by_side
        )

    salt_counts = map(get_salt_counts, sorted({*shares_by_side[0], *shares_by_side[1]}))
    salt_counts = broadcast(
        local_table(spark, salt_counts, "_hash bigint, _left int, _right int")
    )

    def add_salts(
        df: DataFrame, salt_col: str, other_salt_col: str, has_hot_keys: bool
    ) -> DataFrame:
        rows = df.join(salt_counts, expr(f"{hot.hash_sql} = _hash"), "left").drop(
            "_hash"
        )
        rows = rows.fillna({salt_col: 1, other_salt_col: 1})
        salted_df = rows.where(f"{salt_col} = 1").withColumns(
            {salt_col: lit(0), f"{salt_col}_copies": lit(1)}
        )
        if has_hot_keys:
            salted_df = salted_df.unionByName(
                _assign_salts(rows.where(f"{salt_col} > 1"), salt_col)
            )
        return salted_df.withColumn(
            other_salt_col, expr(f"explode(sequence(0, {other_salt_col} - 1))")
        )

    joined_df = add_salts(left, "_left", "_right", bool(hot)).join(
        add_salts(right, "_right", "_left", bool(hot_right)),
        [*on, "_left", "_right"],
        how,
    )
    for copies_col, hot_keys in (("_left_copies", hot), ("_right_copies", hot_right)):
        if hot_keys:
            joined_df = joined_df.withColumn(
                copies_col, expr(f"explode(array_repeat(0, {copies_col}))")
            )
    return joined_df.drop("_left", "_right", "_left_copies", "_right_copies")


def _assign_salts(rows: DataFrame, salt_col: str) -> DataFrame:
    """Replace the salt count in ``salt_col`` with a salt, and add the copy count of each row.

    The salt is derived from the row's values, so it is stable across file layouts and retries.
    Identical rows are counted first, then distributed round-robin starting from that salt.
    """
    counts_df = rows.groupBy(*quote_all(rows.columns)).agg(count("*").alias("_count"))
    offsets = expr(f"explode(sequence(0, int(least(_count, {salt_col})) - 1))")
    base_salt = pmod(row_hash(rows, "salt"), salt_col)
    salt_exprs = {
        salt_col: ((base_salt + F.col("_turn")) % F.col(salt_col)).cast("int"),
        f"{salt_col}_copies": expr(f"int((_count - _turn - 1) DIV {salt_col} + 1)"),
    }
    return (
        counts_df.withColumn("_turn", offsets)
        .withColumns(salt_exprs)
        .drop("_count", "_turn")
    )


@dataclass(frozen=True)
class GroupFacts:
    """A lookup table with a few rows per group, computed once and joined back on the group keys.

    It is broadcast if small enough. Otherwise it is checkpointed and joined with salting.
    """

    table: DataFrame
    by: tuple[str, ...]
    is_small: bool

    @classmethod
    def compute(cls, df: DataFrame, by: Sequence[str]) -> "GroupFacts":
        """Materialize ``df`` and check whether it is small enough to broadcast."""
        materialized_df = materialize(df)
        head = materialized_df.limit(BROADCAST_ROWS + 1).toArrow()
        if head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES:
            return cls(
                df.sparkSession.createDataFrame(head, df.schema), tuple(by), True
            )
        return cls(materialized_df, tuple(by), False)

    def where(self, condition: Column | str) -> "GroupFacts":
        """Return a copy filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def select(self, *columns: Column | str) -> "GroupFacts":
        """Return a copy with only the group keys and ``columns``."""
        return replace(self, table=self.table.select(*quote_all(self.by), *columns))

    def renamed(self, *names: str) -> "GroupFacts":
        """Return a copy with the columns after the group keys renamed to ``names``."""
        return replace(self, table=self.table.toDF(*self.by, *names))

    def attach_to(self, rows: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Join ``rows`` to this table on the group keys."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(self.by), how)
        return skew_join(rows, self.table, self.by, how)


def decode_codes(
    df: DataFrame, lookups: Mapping[str, DataFrame], count_unknown_as: str | None = None
) -> DataFrame:
    """Add a description column for each lookup table, named by its key in ``lookups``.

    Each lookup has two columns: a unique code, named as in ``df``, and its description. Rows with a
    null or unknown code are kept with a null description. ``count_unknown_as`` names an extra
    column that counts each row's non-null codes that have no match in their lookup.
    """
    decoded_df, unknown_count = df, lit(0)
    for name, lookup_df in lookups.items():
        code = col(lookup_df.columns[0])
        lookup_key = f"_{name}_code"
        decoded_df = decoded_df.join(
            lookup_df.toDF(lookup_key, name), code == col(lookup_key), "left"
        )
        if count_unknown_as:
            unknown_count += (code.isNotNull() & col(lookup_key).isNull()).cast("int")
    count_cols = [unknown_count.alias(count_unknown_as)] if count_unknown_as else []
    return decoded_df.select(*quote_all([*df.columns, *lookups]), *count_cols)
