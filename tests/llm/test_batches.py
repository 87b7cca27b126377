"""Tests for the size limit on Arrow batches sent to Python workers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lit, repeat

from prepkit.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    limit_arrow_batch_size,
    with_struct_fields,
)

SIZES_SCHEMA = "own bigint, batch bigint"


def collect_batch_sizes(spark, lengths):
    """Send texts of the given lengths to a worker and return each text's size and batch size."""

    @arrow_udf(SIZES_SCHEMA)
    def measure_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_sizes = [len(text) for text in batch.to_pylist()]
            yield pa.array(
                [{"own": size, "batch": sum(text_sizes)} for size in text_sizes]
            )

    range_df = spark.newSession().range(len(lengths), numPartitions=1)
    texts_df = range_df.select(repeat(lit("x"), lit(lengths)[col("id")]).alias("text"))
    return (
        with_struct_fields(texts_df, measure_sizes("text"), SIZES_SCHEMA)
        .select("own", "batch")
        .collect()
    )


def test_batches_are_bounded_by_bytes(spark):
    rows = collect_batch_sizes(spark, [100_000] * 200)
    assert len(rows) == 200
    assert max(row.batch for row in rows) <= BATCH_BYTES + 100_000


def test_text_larger_than_batch_limit_is_not_split(spark):
    lengths = [5, 3 * BATCH_BYTES, 0, 7]
    assert [row.own for row in collect_batch_sizes(spark, lengths)] == lengths


def test_preserves_batch_limit_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "32m")
    limit_arrow_batch_size(session.range(1))
    assert session.conf.get(BATCH_BYTES_CONF) == "32m"
