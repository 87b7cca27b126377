"""Tests that the external shuffle is lossless, balanced, uniform and deterministic."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from prepkit.llm.frames import with_random_keys
from prepkit.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, tally


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6_000))
    assert len(permutation_counts) == 6 and all(
        900 < count < 1_100 for count in permutation_counts.values()
    )


def test_write_shards_writes_each_row_once_in_contiguous_slots(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, f"text {n}") for n in range(200))]
    docs = documents(spark, rows).selectExpr("*", "'stale' AS Slot")
    written_df = write_shards(docs, 7, str(tmp_path / "out"), bucket_bytes=50_000)
    assert tally(written_df, "doc_id", "text") == Counter(rows)
    expected_slots = {(position % 7, position // 7) for position in range(len(rows))}
    assert set(tally(written_df, "shard", "slot")) == expected_slots
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        assert np.all(np.diff(pq.read_table(file)["slot"]) > 0)


def test_shuffle_order_is_random_and_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        docs = spark.range(0, 2_000, 1, num_partitions).selectExpr(
            "id", "'same' AS text"
        )
        shuffled_df = shuffle_into_shards(docs, 4, seed=seed, bucket_bytes=100_000)
        return [
            row.id
            for row in sorted(
                shuffled_df.collect(), key=lambda row: (row.shard, row.slot)
            )
        ]

    baseline_ids = get_shuffled_ids(1, seed=1)
    assert baseline_ids == get_shuffled_ids(5, seed=1) != get_shuffled_ids(1, seed=2)
    assert abs(np.corrcoef(baseline_ids, range(2_000))[0, 1]) < 0.08


def test_duplicate_rows_get_distinct_random_keys(spark):
    df = spark.range(0, 900, 1, 1).selectExpr("least(id, 600) AS id")
    keyed_df, keys_df = with_random_keys(df, "draw", lit(1), "test")
    random_keys = sorted(row.draw for row in keyed_df.collect())
    assert len(set(random_keys)) == 900 and random_keys == sorted(
        row.draw for row in keys_df.collect()
    )


def test_fewer_rows_than_shards(spark):
    assert write_shards(documents(spark, []), 3).collect() == []
    single_row_df = shuffle_into_shards(documents(spark, [(1, "a")]), 3)
    assert tally(single_row_df, "shard", "slot") == {(0, 0): 1}
