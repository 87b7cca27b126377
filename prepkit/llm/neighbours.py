"""Approximate nearest neighbour search by inner product with an LSH Forest (Bawa et al., 2005).

Each tree hashes a vector to a long random-hyperplane bit string and keeps the hashes sorted, so a
subtree is a contiguous array range. A search descends to the longest prefix that any indexed hash
shares with the query's, then ascends all trees in lockstep until a closer vector is unlikely to
remain. The index is hash-partitioned into segments of bounded size with one forest each, and every
block of queries is searched against every segment, so recall does not degrade as the table grows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from prepkit.functions.columns import col
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.llm.buffers import ranges
from prepkit.workspace import materialize_parquet

# A key is the tree index followed by a hash of this many bits.
HASH_BITS = 48
_VECTORS_PER_CHUNK = 512
# Cap on the partition count; beyond it, each task processes several tiles sequentially.
_MAX_TASKS = 2**16


@dataclass(frozen=True)
class ForestSettings:
    """Size and search settings for the LSH forests.

    A search continues until a vector as close as the farthest required neighbour would have been
    found with probability ``recall``; 1 makes the search exact. Each task holds one index segment
    of about ``segment_rows`` vectors and one block of about ``block_rows`` queries.
    """

    trees: int = 64
    recall: float = 0.95
    segment_rows: int = 8_192
    block_rows: int = 4_096
    seed: int = DEFAULT_SEED


class HashForest:
    """An in-memory LSH Forest index over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self.vectors, self.trees = vectors, trees
        shape = vectors.shape[1], trees * HASH_BITS
        self.planes = np.random.default_rng(seed).standard_normal(shape)
        norms = np.linalg.norm(vectors, axis=1)
        self.least_norm = float(norms.min())
        self.greatest_norm = float(norms.max())
        keys = self.keys_of(vectors).ravel()
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], order // trees

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hash key of each vector in each tree."""
        hash_bytes = np.zeros((len(vectors), self.trees, 8), np.uint8)
        for start in range(0, len(vectors), _VECTORS_PER_CHUNK):
            chunk = slice(start, start + _VECTORS_PER_CHUNK)
            sign_bits = (vectors[chunk] @ self.planes > 0).reshape(
                -1, self.trees, HASH_BITS
            )
            hash_bytes[chunk, :, : HASH_BITS // 8] = np.packbits(sign_bits, axis=2)
        return hash_bytes.view("<i8")[:, :, 0] | (np.arange(self.trees) << HASH_BITS)

    def ascend(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the candidate rows added at each level, from the longest prefix up to the roots.

        Each batch comes with a depth: all rows sharing a prefix of that length have been yielded.
        """
        low = high = np.searchsorted(self.keys, keys)
        depth = self._longest_prefix(keys, low, high)
        while depth >= 0:
            suffix_mask = (1 << (HASH_BITS - depth)) - 1
            start, end = np.searchsorted(
                self.keys, [keys & ~suffix_mask, (keys | suffix_mask) + 1]
            )
            new_positions = ranges(
                np.append(start, high), np.append(low - start, end - high)
            )
            low, high = start, end
            depth = self._longest_prefix(keys, low, high)
            yield self.rows[new_positions], max(depth + 1, 0)

    def _longest_prefix(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> int:
        """Return the longest common prefix, in bits, of any key and a hash outside its range.

        The result is negative if no such hash remains.
        """
        adjacent = np.array([low - 1, high])
        in_bounds = (adjacent >= 0) & (adjacent < len(self.keys))
        xor_distances = self.keys.take(adjacent, mode="clip") ^ keys
        min_distance = xor_distances.min(where=in_bounds, initial=1 << HASH_BITS)
        return HASH_BITS - int(min_distance).bit_length()

    def search(
        self,
        query: np.ndarray,
        keys: np.ndarray,
        self_row: int,
        k: int,
        local_k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows found and their scores, excluding ``self_row``.

        Ties go to the lower row index. ``local_k`` is the number of the query's global neighbours
        expected in this forest.
        """
        scores = np.full(len(self.vectors), -np.inf)
        is_seen = np.zeros(len(self.vectors), bool)
        for rows, depth in self.ascend(keys):
            is_new = np.zeros_like(is_seen)
            is_new[rows[rows != self_row]] = True
            rows = np.flatnonzero(is_new & ~is_seen)
            is_seen[rows] = True
            # Unlike matmul, einsum gives identical vectors identical scores regardless of position.
            scores[rows] = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
            candidates = np.flatnonzero(is_seen)
            if len(candidates) >= k:
                threshold = np.partition(scores[candidates], -local_k)[-local_k]
                if self._chance_to_miss(query, float(threshold), depth) < 1 - recall:
                    break
        if len(candidates) > k:
            candidates = candidates[
                scores[candidates] >= np.partition(scores[candidates], -k)[-k]
            ]
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return top_k, scores[top_k]

    def _chance_to_miss(self, query: np.ndarray, score: float, depth: int) -> float:
        """Bound the probability of missing a vector that scores at least ``score``.

        A vector is missed if it shares a ``depth``-bit prefix with the query in no tree.
        """
        norm = self.greatest_norm if score > 0 else self.least_norm
        norm_product = norm * math.sqrt(query @ query)
        cosine = min(max(score / norm_product, -1.0), 1.0) if norm_product else -1.0
        return (1 - (1 - math.acos(cosine) / math.pi) ** depth) ** self.trees


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding self-matches.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's id and ``score``, the exact inner
    product in double precision. Ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros or that have a
    null or non-finite component. Duplicate ids keep the lexicographically smallest vector. Only
    vectors of the same dimension are compared. Other columns are ignored.
    """
    index_df = materialize_parquet(
        _filter_valid_vectors(vectors, id_column, vector_column), "vectors"
    )
    query_df = materialize_parquet(
        _filter_valid_vectors(queries, id_column, vector_column), "queries"
    )
    num_segments = index_df.count() // settings.segment_rows + 1
    num_blocks = query_df.count() // settings.block_rows + 1

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("id"), num_buckets)

    def replicate_to_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(num_buckets - 1)))

    def group_by_tile(df: DataFrame, segment: Column, block: Column) -> GroupedData:
        tile_keys = ["segment", "block", "dimension"]
        tiled_df = df.withColumn("segment", segment).withColumn("block", block)
        return tiled_df.repartition(
            min(2 * num_segments * num_blocks, _MAX_TASKS), *tile_keys
        ).groupBy(*tile_keys)

    id_type = index_df.schema["id"].dataType.simpleString()
    local_k = math.ceil(k / num_segments)
    candidates_df = (
        group_by_tile(
            index_df, hash_to_bucket(num_segments), replicate_to_buckets(num_blocks)
        )
        .cogroup(
            group_by_tile(
                query_df, replicate_to_buckets(num_segments), hash_to_bucket(num_blocks)
            )
        )
        .applyInArrow(
            lambda segment, block: _search_tile(segment, block, k, local_k, settings),
            f"query_id {id_type}, id {id_type}, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k_df = candidates_df.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    return (
        df.select(col(id_column).alias("id"), col(vector_column).alias("vector"))
        .where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )


def _search_tile(
    segment: pa.Table, block: pa.Table, k: int, local_k: int, settings: ForestSettings
) -> pa.Table:
    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(table["vector"])
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )

    segment, rows, scores = segment.sort_by("id"), [], []
    if len(segment) and len(block):
        forest = HashForest(to_matrix(segment), settings.trees, settings.seed)
        queries = to_matrix(block)
        self_rows = pc.index_in(block["id"], segment["id"]).fill_null(-1).to_pylist()
        search_args = zip(queries, forest.keys_of(queries), self_rows)
        rows, scores = zip(
            *(forest.search(*args, k, local_k, settings.recall) for args in search_args)
        )
    query_indices = np.repeat(
        np.arange(len(rows)), [len(neighbours) for neighbours in rows]
    )
    return pa.table(
        {
            "query_id": block["id"].take(query_indices).cast(segment["id"].type),
            "id": segment["id"].take(np.concatenate([np.zeros(0, int), *rows])),
            "score": np.concatenate([np.zeros(0), *scores]),
        }
    )
