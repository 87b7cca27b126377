"""Deterministic sampling and train / validate / test splits.

Rows are assigned by a seeded hash of ``keys``, which must uniquely identify each row. Results are
the same across runs and file layouts, and the rows themselves are never shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, shiftright, when

from prepkit.functions.columns import array_lookup, quote_all
from prepkit.functions.draws import DEFAULT_SEED, random_long, random_uniform
from prepkit.operators.reshape import unpivot_numeric_columns, reindex_by_keys
from prepkit.workspace import local_table, materialize

CHART_SAMPLE_SIZE = 1_000
SPLITS = ("train", "validate", "test")
TEST_FRACTION = 0.2
# Fraction of the rows that remain after the test set is removed.
VALIDATE_FRACTION = 0.3

# Oversampling factor: the prefilter keeps roughly this multiple of the requested sample size.
SPARE_FACTOR = 2
# Each scan for a split boundary counts 2 ** bits hash ranges. Ranges with at most that many rows
# are then split into individual hashes.
BITS_PER_SCAN = 11


def sample_rows(
    df: DataFrame, n: int, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample without replacement the ``n`` rows with the lowest hashes, or all rows if fewer."""
    row_hash = random_uniform(keys, seed, "sample")
    return _top_n_with_prefilter(
        lambda k: df.where(row_hash < 1 / k),
        df.count(),
        n,
        [row_hash, *quote_all(keys)],
    )


def sample_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    n: int,
    keys: tuple[str, str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``n`` rows of an inner join, or all if fewer, without computing the full join.

    ``keys`` holds the unique key of each side. Every row is hashed to a bucket, and only rows in
    the same bucket are joined. This gives all pairs equal probability and, like salting, spreads
    hot keys across tasks.
    """
    left_counts_df = left.groupBy(*quote_all(on)).agg(count("*").alias("_left"))
    right_counts_df = right.groupBy(*quote_all(on)).agg(count("*").alias("_right"))
    join_size_expr = expr("nvl(sum(double(_left) * _right), 0)")
    (join_size,) = (
        left_counts_df.join(right_counts_df, list(on)).agg(join_size_expr).first()
    )

    def join_within_buckets(num_buckets: int) -> DataFrame:
        bucketed_left, bucketed_right = (
            side.withColumn(
                "_lot", pmod(random_long([key], seed, f"lot {index}"), num_buckets)
            )
            for index, (side, key) in enumerate(zip((left, right), keys))
        )
        return bucketed_left.join(bucketed_right, [*on, "_lot"]).drop("_lot")

    return _top_n_with_prefilter(
        join_within_buckets,
        join_size,
        n,
        [random_uniform(keys, seed, "sample"), *quote_all(keys)],
    )


def _top_n_with_prefilter(
    prefilter: Callable[[int], DataFrame],
    population_size: float,
    n: int,
    order: list[Column | str],
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` from ``prefilter(k)``, a random 1-in-``k`` sample.

    Without the prefilter, every partition would send ``n`` rows to a single task. ``k`` is chosen
    to keep several times more rows than needed, and is reduced for a retry if too few remain.
    """
    k = int(population_size / (SPARE_FACTOR * n + 100))
    while k > 1:
        sample_df = materialize(prefilter(k).orderBy(*order).limit(n))
        if sample_df.count() == n:
            return sample_df
        k //= 4
    return prefilter(1).orderBy(*order).limit(n)


def scatter_points(
    sample_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot ``sample_df`` into scatter plot points, with one ``x`` per row and ``feature``."""
    return unpivot_numeric_columns(sample_df, features, keep=[*keys, *keep]).select(
        *quote_all(keys),
        array_lookup(features, "position").alias("feature"),
        col("value").alias("x"),
        *quote_all(keep),
    )


@dataclass(frozen=True)
class Split:
    """A table whose ``split`` column assigns each row to one of three disjoint sets."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training set, used to fit models."""
        return self._part("train")

    @property
    def validate(self) -> DataFrame:
        """The validation set, used for model selection."""
        return self._part("validate")

    @property
    def test(self) -> DataFrame:
        """The test set, held out for final evaluation."""
        return self._part("test")

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "Split":
        """Apply a row-wise transformation, such as a fitted scaler, to all three sets."""
        return Split(step(self.rows))

    def sets(self, suffix: str = "") -> dict[str, DataFrame]:
        """Return the three sets, keyed by split name plus ``suffix``."""
        return {name + suffix: self._part(name) for name in SPLITS}

    def tables(self) -> dict[str, DataFrame]:
        """Return the three sets and a table of their shapes, keyed by name."""
        return {**self.sets(), "split_shapes": self.shapes()}

    def shapes(self) -> DataFrame:
        """Return ``num_rows`` and ``num_columns`` for each set, including empty ones."""
        split_names_df = local_table(
            self.rows.sparkSession, zip(SPLITS), "split string"
        )
        counts_df = self.rows.groupBy("split").agg(count("*").alias("num_rows"))
        shapes_df = reindex_by_keys(
            counts_df, split_names_df, ["split"], zero=["num_rows"]
        )
        return shapes_df.withColumn("num_columns", lit(len(self.rows.columns) - 1))

    def _part(self, name: str) -> DataFrame:
        return self.rows.where(col("split") == name).drop("split")


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    test_fraction: float = TEST_FRACTION,
    validate_fraction: float = VALIDATE_FRACTION,
) -> Split:
    """Randomly split into sets of exact sizes, rounding the test and validation sizes up.

    The rows with the lowest hashes form the test set and the next lowest form the validation set,
    so only the two boundary hashes need to be found.
    """
    row_hash = random_long(keys, seed, "split")
    hashes_df = df.select(row_hash.alias("draw"))
    initial_ranges = _refine_hash_ranges(hashes_df, [_DrawRange.everything()])
    n = sum(hash_range.rows for hash_range in initial_ranges)
    test_size = math.ceil(Fraction(str(test_fraction)) * n)
    validate_size = math.ceil(Fraction(str(validate_fraction)) * (n - test_size))
    cutoffs = _find_hashes_at_ranks(
        hashes_df,
        initial_ranges,
        [rank for rank in (test_size, test_size + validate_size) if rank],
    )
    test_cutoff = cutoffs.get(test_size)
    validate_cutoff = cutoffs.get(test_size + validate_size)
    label = when(row_hash <= test_cutoff, "test").when(
        row_hash <= validate_cutoff, "validate"
    )
    return Split(df.withColumn("split", label.otherwise("train")))


def stable_split(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    test_fraction: float = TEST_FRACTION,
    validate_fraction: float = VALIDATE_FRACTION,
) -> Split:
    """Split by key hash into sets of approximate sizes. Assignments are stable as data grows."""
    row_hash = random_uniform(keys, seed, "split")
    holdout_fraction = test_fraction + validate_fraction * (1 - test_fraction)
    label = (
        when(row_hash < test_fraction, "test")
        .when(row_hash < holdout_fraction, "validate")
        .otherwise("train")
    )
    return Split(df.withColumn("split", label))


class _DrawRange(NamedTuple):
    """An inclusive hash range from ``low`` to ``high``, with its row count in ``rows``."""

    low: int
    high: int
    rows: float

    @classmethod
    def everything(cls) -> "_DrawRange":
        return cls(-(2**63), 2**63 - 1, math.inf)


def _refine_hash_ranges(
    hashes_df: DataFrame, ranges: Sequence[_DrawRange]
) -> list[_DrawRange]:
    """Split ``ranges`` into subranges, or into individual hashes if they all have few rows."""
    shift = 0
    if max(hash_range.rows for hash_range in ranges) > 2**BITS_PER_SCAN:
        max_width = max(hash_range.high - hash_range.low for hash_range in ranges)
        shift = max(max_width.bit_length() - BITS_PER_SCAN, 0)
    subranges_df = (
        hashes_df.where(
            " OR ".join(
                f"draw BETWEEN {hash_range.low}L AND {hash_range.high}L"
                for hash_range in ranges
            )
        )
        .groupBy(shiftright("draw", shift))
        .agg(F.min("draw"), F.max("draw"), count("*"))
    )
    return sorted(_DrawRange(*row[1:]) for row in subranges_df.collect())


def _find_hashes_at_ranks(
    hashes_df: DataFrame, ranges: list[_DrawRange], ranks: Sequence[int]
) -> dict[int, int]:
    """Return the hash at each one-based rank. ``ranges`` must be sorted and cover all hashes."""
    while True:
        range_by_rank, offset = {}, 0
        for hash_range in ranges:
            range_by_rank.update(
                {
                    rank: hash_range
                    for rank in ranks
                    if offset < rank <= offset + hash_range.rows
                }
            )
            offset += hash_range.rows
        unresolved = {
            hash_range
            for hash_range in range_by_rank.values()
            if hash_range.low < hash_range.high
        }
        if not unresolved:
            return {rank: hash_range.low for rank, hash_range in range_by_rank.items()}
        ranges = sorted(
            [
                *(set(ranges) - unresolved),
                *_refine_hash_ranges(hashes_df, sorted(unresolved)),
            ]
        )
