"""Shuffle a corpus into shards with a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass partitions rows into buckets by a seeded hash. The second loads one bucket at a time,
permutes it with Fisher-Yates and writes it out. Concatenating the buckets gives a uniformly random
row order, which is split into shards of equal row counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, struct
from pyspark.sql.types import StructType

from prepkit.functions.columns import unique_column_name, quote_all
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.llm.buffers import lengths_to_offsets
from prepkit.llm.frames import text_or_empty, with_random_keys
from prepkit.workspace import scratch_folder

BUCKET_BYTES = 32 * 1024**2
# Estimated memory overhead per row, excluding its text.
ROW_BYTES = 256


def fisher_yates(n: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(n)``."""
    order = list(range(n))
    for i, j in enumerate(rng.integers(np.arange(n), n).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def shuffle_into_shards(
    docs_df: DataFrame,
    num_shards: int,
    *,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Assign each row a random 0-based ``shard`` and a contiguous 0-based ``slot`` within it.

    Shard row counts differ by at most one, so some shards are empty if there are fewer rows than
    shards. All rows are preserved unchanged, including null, empty and duplicate ones. The order is
    determined by the rows, ``seed`` and ``bucket_bytes``. Only one row count per bucket is
    collected to the driver.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs_df = docs_df.drop("shard", "slot")
    key_column = unique_column_name(docs_df, "draw")
    row_size = octet_length(text_or_empty(text_column)).cast("bigint") + ROW_BYTES
    keyed_df, sizes_df = with_random_keys(
        docs_df, key_column, row_size, f"shuffle:{seed}"
    )

    num_buckets = (sizes_df.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    nonempty_buckets = (
        sizes_df.groupBy(pmod("draw", num_buckets).alias("bucket")).count().toArrow()
    )
    bucket_counts = np.zeros(num_buckets, np.int64)
    bucket_counts[nonempty_buckets["bucket"].to_numpy()] = nonempty_buckets[
        "count"
    ].to_numpy()
    bucket_starts = docs_df.sparkSession.sparkContext.broadcast(
        lengths_to_offsets(bucket_counts)
    )
    rows_per_shard, remainder = divmod(int(bucket_counts.sum()), num_shards)
    shard_starts = lengths_to_offsets(
        rows_per_shard + (np.arange(num_shards) < remainder)
    )

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        # Input order is nondeterministic; sort by random key first so task retries are consistent.
        order = np.argsort(bucket["draw"].to_numpy())
        order = order[
            fisher_yates(len(order), np.random.default_rng([seed, bucket_id]))
        ]
        global_position = bucket_starts.value[bucket_id] + np.arange(len(order))
        shard = (
            np.searchsorted(shard_starts, global_position, "right").astype(np.int32) - 1
        )
        slot = global_position - shard_starts[shard]
        return pa.table(
            {"row": bucket["row"].take(order), "shard": shard, "slot": slot}
        )

    wrapped_df = keyed_df.select(struct(*quote_all(docs_df.columns)), key_column).toDF(
        "row", "draw"
    )
    schema = StructType(
        [wrapped_df.schema["row"], *StructType.fromDDL("shard int, slot bigint")]
    )
    return (
        wrapped_df.withColumn("bucket", pmod("draw", num_buckets))
        .groupBy("bucket")
        .applyInArrow(shuffle_bucket, schema)
        .select("row.*", "shard", "slot")
    )


def write_shards(
    docs_df: DataFrame, num_shards: int, path: str | None = None, **options
) -> DataFrame:
    """Write :func:`shuffle_into_shards` output as Parquet partitioned by shard, and read it back.

    ``path`` must not already exist; it defaults to a new shared scratch directory. Partitions are
    named ``shard=<n>``, and each file is sorted by ``slot``.
    """
    spark = docs_df.sparkSession
    path = path or scratch_folder(spark, "shards")
    shuffled_df = shuffle_into_shards(docs_df, num_shards, **options)
    sorted_df = shuffled_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(shuffled_df.schema).parquet(path)
