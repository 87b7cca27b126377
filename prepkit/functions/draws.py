"""Deterministic pseudo-random numbers.

Each value is a hash of a seed and the row's key. Unlike ``rand()``, it does not depend on row
order, file layout or task retries, and adding rows never changes the values of existing rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import BinaryType, NumericType, StringType

from prepkit.functions.columns import col, quote

DEFAULT_SEED = 514


def random_long(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit integer per key.

    Different salts give independent values, so that sampling a table does not select the same
    rows that a split with the same seed assigns to the test set.
    """
    if not keys:
        raise ValueError("a repeatable draw needs at least one key column")
    # xxhash64 skips nulls, so prefix each key with its position to tell (null, 1) from (1, null).
    parts = [
        part for position, key in enumerate(keys) for part in (lit(position), col(key))
    ]
    return xxhash64(lit(f"{salt}:{seed}"), *parts)


def row_hash(df: DataFrame, salt: str) -> Column:
    """Return a uniformly distributed 64-bit hash of ``salt`` and all columns, of any type."""
    parts = []
    for field in df.schema:
        column = quote(field.name)
        is_primitive = isinstance(field.dataType, NumericType | StringType | BinaryType)
        parts += [
            f"{column} IS NULL",
            column if is_primitive else f"to_json(array({column}))",
        ]
    return xxhash64(lit(salt), expr(f"xxhash64({', '.join(parts)})"))


def random_uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1) per key."""
    return shiftrightunsigned(random_long(keys, seed, salt), 11) / float(2**53)
