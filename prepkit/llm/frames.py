"""DataFrame helpers shared by the corpus operators.

The operators reduce each group with a partial aggregation, materialize the result and join it back
to the group's rows. Both sides of that join are plain shuffles, which adaptive query execution
(AQE) requires in order to split a skewed key across tasks.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    expr,
    getbit,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from prepkit.functions.columns import (
    col,
    with_optimizer_barrier,
    unique_column_name,
    quote_all,
)
from prepkit.functions.draws import row_hash
from prepkit.llm.buffers import SLICE_BYTES, iter_slices, to_struct_array
from prepkit.workspace import materialize_parquet

# Up to this many identical rows share a random key; above it, each row gets its own.
MAX_ROWS_PER_RANDOM_KEY = 8
FILTER_BITS = 2**26
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2

Kernel = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]]


def text_or_empty(column: Column | str) -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite document key that handles null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(col(text_column)).alias("content"),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, deterministically. Each task shuffles only its top row for each key."""
    rank_column = unique_column_name(df, "place")
    window = Window.partitionBy(col(key)).orderBy(row_hash(df, "tie"))
    return (
        df.withColumn(rank_column, row_number().over(window))
        .where(col(rank_column) == 1)
        .drop(rank_column)
    )


def materialize_aggregate(df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate, coalesced to at most one partition per core to avoid small files."""
    return materialize_parquet(
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism), label
    )


@dataclass(frozen=True)
class KeyFilter:
    """A bitmap membership filter for 64-bit keys, small enough to broadcast at any cardinality.

    Keys that are equal modulo ``bits`` share a bit. There are no false negatives, but the false
    positive rate grows as the bitmap fills, so the filter must be followed by an exact check.
    """

    words: DataFrame
    bits: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, bits: int = FILTER_BITS) -> "KeyFilter":
        """Build a filter from the keys in ``df``, stored as at most ``bits / 64`` bitmap words."""
        words_df = (
            df.select(pmod(key, bits).alias("slot"))
            .groupBy(shiftright("slot", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS mask"))
        )
        return cls(materialize_aggregate(words_df, "key-filter"), bits)

    def flag(self, df: DataFrame, key: Column, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` that is false if the key is definitely not in the set."""
        word_column = unique_column_name(df, "word")
        mask_column = unique_column_name(df, "mask")
        bit_index = pmod(key, self.bits)
        words_df = broadcast(self.words.toDF(word_column, mask_column))
        is_set = (
            getbit(coalesce(mask_column, lit(0)), (bit_index % 64).cast("int")) == 1
        )
        joined_df = df.join(
            words_df, shiftright(bit_index, 6) == col(word_column), "left"
        )
        return joined_df.withColumn(output_column, is_set).drop(
            word_column, mask_column
        )


def prefilter_for_join(df: DataFrame, other_df: DataFrame, on: str) -> DataFrame:
    """Drop most rows of ``df`` that have no match in ``other_df``, to reduce the join's shuffle."""
    key_hash = xxhash64(on)
    match_column = unique_column_name(df, "passes")
    return (
        KeyFilter.of(other_df, key_hash)
        .flag(df, key_hash, match_column)
        .where(match_column)
        .drop(match_column)
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to about ``BATCH_BYTES`` for the rest of the session and return ``df``.

    Spark's default suits short rows. A batch of full documents is buffered several times off-heap,
    where it cannot spill to disk. A limit already set on the session is left unchanged.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def with_struct_fields(df: DataFrame, struct: Column, ddl: str) -> DataFrame:
    """Expand a Python UDF's struct into columns, evaluating it once despite downstream filters."""
    struct_column = unique_column_name(df, "fields")
    fields = {
        field: col(struct_column)[field] for field in StructType.fromDDL(ddl).names
    }
    computed_df = limit_arrow_batch_size(df).withColumn(
        struct_column, with_optimizer_barrier(struct)
    )
    return computed_df.withColumns(fields).drop(struct_column)


def with_kernel(
    df: DataFrame,
    source: Column,
    make_kernel: Callable[[], Kernel],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``ddl`` by applying a Python kernel to a non-null string or binary column.

    Each task calls ``make_kernel`` once and passes the kernel slices of about ``slice_bytes`` to
    bound its memory use. Only ``source`` is sent from the JVM to Python.
    """

    @arrow_udf(ddl)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            for values in iter_slices(batch, slice_bytes):
                yield to_struct_array(**kernel(values))
        pa.default_memory_pool().release_unused()

    return with_struct_fields(df, apply_kernel(source), ddl)


def with_random_keys(
    df: DataFrame, key_column: str, size: Column, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Add a uniform 64-bit random key to ``df`` as ``key_column``.

    Returns the keyed DataFrame and a materialized ``(draw, size)`` table with each row's key and
    size. Keys are row hashes, so they do not depend on file layout or task retries. Only heavily
    duplicated rows are also salted by position, to avoid skewing a single task; those rows are
    materialized to keep their keys stable.
    """
    keyed_df = df.withColumn(key_column, row_hash(df, salt))
    sizes_df = materialize_parquet(
        keyed_df.select(key_column, size.alias("size")), "census"
    )
    hot_keys_df = (
        sizes_df.groupBy(key_column)
        .count()
        .where(F.col("count") > MAX_ROWS_PER_RANDOM_KEY)
    )
    hot_keys_df = materialize_parquet(hot_keys_df.select(key_column), "repeated-rows")
    if not hot_keys_df.isEmpty():
        salted_key = xxhash64(key_column, monotonically_increasing_id())
        salted_df = materialize_parquet(
            keyed_df.join(hot_keys_df, key_column, "semi").withColumn(
                key_column, salted_key
            ),
            "copies",
        )
        sizes_df = sizes_df.join(hot_keys_df, key_column, "anti").union(
            salted_df.select(key_column, size)
        )
        keyed_df = keyed_df.join(hot_keys_df, key_column, "anti").unionByName(salted_df)
    return keyed_df.select(*quote_all(df.columns), key_column), sizes_df.toDF(
        "draw", "size"
    )
