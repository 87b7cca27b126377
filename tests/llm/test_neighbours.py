"""Tests comparing LSH forest nearest-neighbour search with brute force."""

import numpy as np
import pytest

from prepkit.llm.neighbours import (
    HASH_BITS,
    ForestSettings,
    HashForest,
    nearest_neighbours,
)
from prepkit.llm.reports import similar_embeddings
from tests.support import collect_sorted_rows, read_source_pandas

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(neighbours_df, matrix, k):
    """Assert that the scores match the exact dot products and return recall@k."""
    hits, rows = 0, neighbours_df.collect()
    for row in rows:
        scores = matrix @ matrix[row.query_id]
        assert row.score == pytest.approx(scores[row.vec_id], rel=1e-12)
        scores[row.query_id] = -np.inf
        hits += (scores > scores[row.vec_id]).sum() < k
    return hits / (k * len({row.query_id for row in rows}))


def test_report_meets_recall_target(spark, larger_sample_dir):
    vectors = (
        read_source_pandas(larger_sample_dir, "embeddings")
        .sort_values("vec_id")
        .embedding
    )
    neighbours_df = similar_embeddings(spark, larger_sample_dir)
    assert recall(neighbours_df, np.stack(vectors).astype(float), 20) >= 0.95


@pytest.mark.parametrize("target", [0.95, 1.0])
def test_recall_across_segments_and_blocks_with_unequal_norms(table, target):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, (3_000, 1))).astype(
        np.float32
    )
    vectors_df = table(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    forest_settings = ForestSettings(recall=target, segment_rows=1_024, block_rows=32)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), 10, forest_settings
    )
    assert recall(neighbours_df, matrix.astype(float), 10) >= target


def test_ascend_yields_rows_by_longest_common_prefix():
    matrix = np.random.default_rng(2).normal(size=(200, 8))
    forest = HashForest(matrix[1:], trees=4, seed=0)
    query_keys, *indexed_keys = forest.keys_of(matrix)
    prefix_lengths = np.array(
        [
            HASH_BITS - int((keys ^ query_keys).min()).bit_length()
            for keys in indexed_keys
        ]
    )
    seen = set()
    for rows, depth in forest.ascend(query_keys):
        seen |= set(rows)
        assert seen == set(np.flatnonzero(prefix_lengths >= depth))
    assert len(seen) == 199


def test_breaks_ties_and_skips_invalid_vectors(table):
    valid_rows = [
        (1, [1, 0]),
        (4, [2, 0]),
        (3, [2, 0]),
        (3, [2, 0]),
        (3, [5, 0]),
        (2, [-1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [9, 9, 9],
    ]
    rows = [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
    vectors_df = table(rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS rank", "0 AS id"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_tables(table):
    empty_df = table([], VECTORS_SCHEMA)
    single_row_df = table([(1, [1.0])], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, single_row_df, 3).collect() == []
    assert nearest_neighbours(single_row_df, empty_df, 3).collect() == []
