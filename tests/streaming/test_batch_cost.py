"""Test that micro-batches do not rescan the properties table or the full history."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from prepkit.operators.duplicates import build_key_range_filter
from prepkit.sources.catalog import (
    BATCH_BYTES_SETTING,
    PROPERTIES,
    TRANSACTIONS,
    table_path,
)
from prepkit.streaming import transactions
from prepkit.workspace import settings
from tests.datasets import write_table
from tests.support import assert_same_table, get_final_plan, run_sql


def test_late_arriving_id_does_not_widen_key_range_filter(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "history"))
    batch_df = spark.range(99_990, 100_500).union(spark.range(7, 8))
    filtered_df = spark.read.parquet(str(tmp_path / "history")).where(
        build_key_range_filter(batch_df, "id")
    )
    assert sorted(row.id for row in filtered_df.collect()) == [
        7,
        *range(99_990, 100_000),
    ]
    assert "PushedFilters: [Or(" in get_final_plan(filtered_df)


def test_properties_table_is_read_once_across_batches(
    spark, sample_dir, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    state_dir = str(tmp_path / "state")
    sales = pq.read_table(table_path(sample_dir, TRANSACTIONS)).sort_by(
        "transaction_id"
    )
    for part, indices in enumerate(np.array_split(np.arange(len(sales)), 10)):
        write_table(
            pa.concat_tables([sales.take(indices), sales[:1]]),
            data_dir,
            TRANSACTIONS,
            part,
        )
    for name in (PROPERTIES, "propertylandusetype"):
        Path(table_path(str(data_dir), name)).symlink_to(table_path(sample_dir, name))
    reads, read_table = [], transactions.read_table
    monkeypatch.setattr(
        transactions, "read_table", lambda *a: reads.append(a[2]) or read_table(*a)
    )

    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        actual = transactions.stream_enrich_transactions(
            spark, str(data_dir), state_dir
        )
    assert len(list(tmp_path.glob("state/checkpoint/commits/[0-9]*"))) == 10
    assert reads == [PROPERTIES]
    assert_same_table(
        actual, run_sql(str(data_dir), "FROM $stream_enrich_transactions")
    )
