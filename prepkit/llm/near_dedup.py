"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Buckets are never expanded into all of their pairs, and bucket size is not capped:

1. Documents with identical shingle sets are collapsed into one *node*.
2. The *hub* of each bucket is its node with the most bucket collisions. Buckets with the same hub
   form a *candidate group*, whose members are first verified against the hub only.
3. A group whose members are then all connected is resolved, as is typical for groups of duplicates.
4. In the remaining groups, members are compared pairwise in *tiles* (block pairs) of bounded size.
   Large groups are first pruned of members whose overlap with other components is provably too
   small, such as documents that share only boilerplate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from prepkit.functions.columns import col, unique_column_name, quote_all
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.llm.buffers import lengths_to_offsets, to_list_array
from prepkit.llm.components import connected_components
from prepkit.llm.frames import (
    KeyFilter,
    document_key,
    deduplicate_by_key,
    prefilter_for_join,
    materialize_aggregate,
    text_or_empty,
    with_kernel,
)
from prepkit.llm.minhash import (
    CirculantMinHash,
    band_keys,
    cluster_similar_sets,
    shingle_sets,
)
from prepkit.workspace import materialize_parquet

# Each set counts as at least this many shingles in a block, which bounds the sets per tile.
_MIN_DOC_LOAD = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate generation settings.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``percent / 100``. A pair with similarity ``j`` shares no bucket with probability
    ``(1 - j ** band_rows) ** bands``: with the defaults, 5e-6 at 0.75 and 5e-8 at 0.8.
    ``positions`` is the length of the MinHash permutations. A tile holds two blocks of about
    ``block_shingles`` shingles each.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    positions: int = 2**20
    block_shingles: int = 2**18
    seed: int = DEFAULT_SEED

    def is_met(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
        overlap = overlap.cast("bigint")
        size_sum = size_sum.cast("bigint")
        return (100 + self.percent) * overlap >= self.percent * size_sum


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width
    has one shingle. A null or blank text has no shingles and matches nothing. One document per
    component is marked ``kept``; if that document is repeated, all of its rows are marked. Null ids
    sort last.
    """
    key_column = unique_column_name(docs, "key")
    component_column = unique_column_name(docs, "verdict")
    components_df = _find_components(docs, similarity, id_column, text_column)
    components_df = components_df.select(
        F.col("doc").alias(key_column), struct("size", "root").alias(component_column)
    )
    size = col(component_column)["size"]
    root = col(component_column)["root"]
    return (
        docs.withColumn(key_column, document_key(id_column, text_column))
        .join(components_df, key_column, "left")
        .withColumns(
            {
                "n_shingles": size,
                "component_id": root["id"],
                "kept": root == col(key_column),
            }
        )
        .drop(key_column, component_column)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row per component found by :func:`mark_near_duplicates`."""
    key_column = unique_column_name(docs, "key")
    candidate_column = unique_column_name(docs, "suspect")
    components_df = _find_components(docs, similarity, id_column, text_column)
    duplicate_filter = KeyFilter.of(
        components_df.where("doc != root OR count > 1"), xxhash64("doc")
    )
    keyed_df = docs.withColumn(key_column, document_key(id_column, text_column))
    keyed_df = duplicate_filter.flag(keyed_df, xxhash64(key_column), candidate_column)
    duplicate_keys_df = components_df.where("doc != root").select(
        F.col("doc").alias(key_column)
    )
    retained_df = keyed_df.where(candidate_column).join(
        duplicate_keys_df, key_column, "anti"
    )
    if not components_df.where("doc = root AND count > 1").isEmpty():
        retained_df = deduplicate_by_key(retained_df, key_column)
    return (
        keyed_df.where(~col(candidate_column))
        .unionByName(retained_df)
        .select(*quote_all(docs.columns))
    )


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each distinct ``doc`` with its set ``size``, row ``count`` and component ``root``."""
    texts_df = docs.select(
        document_key(id_column, text_column).alias("doc"),
        text_or_empty(text_column).alias("text"),
    )
    signatures_df = materialize_parquet(
        _compute_signatures(texts_df, similarity), "signatures"
    )
    nodes_df = signatures_df.where("size > 0").groupBy("digest")
    nodes_df = nodes_df.agg(
        F.min("doc").alias("node"), first("buckets").alias("buckets")
    )
    nodes_df = materialize_aggregate(nodes_df, "nodes")

    groups_df = materialize_aggregate(_build_candidate_groups(nodes_df), "circles")
    sets_df = materialize_parquet(
        _candidate_shingle_sets(texts_df, groups_df, similarity.shingle_words),
        "shingle-sets",
    )
    hub_components_df = connected_components(
        _find_hub_edges(groups_df, sets_df, similarity)
    )
    members_df = _resolve_roots(
        groups_df.withColumn("root", F.col("node")), hub_components_df
    )
    tile_components_df = connected_components(
        _find_remaining_edges(members_df, sets_df, similarity)
    )

    doc_roots_df = (
        signatures_df.groupBy("doc", "size", "digest")
        .count()
        .join(nodes_df.select("digest", "node"), "digest", "left")
        .select("doc", "size", "count", coalesce("node", "doc").alias("root"))
    )
    return materialize_parquet(
        _resolve_roots(
            _resolve_roots(doc_roots_df, hub_components_df), tile_components_df
        ),
        "components",
    )


def _resolve_roots(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace each row's ``root`` with the root of its component."""
    joined_df = df.join(components_df.toDF("root", "new_root"), "root", "left")
    return joined_df.withColumn("root", coalesce("new_root", "root")).drop("new_root")


def _compute_signatures(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set digest and LSH bucket per band."""
    permutations = texts_df.sparkSession.sparkContext.broadcast(
        CirculantMinHash.draw_permutations(similarity.positions, similarity.seed)
    )
    width = similarity.shingle_words
    num_bands = similarity.bands
    rows_per_band = similarity.band_rows

    def hash_batch(batch: pa.Array) -> dict[str, pa.Array]:
        sets = shingle_sets(batch, width)
        signatures = CirculantMinHash(*permutations.value).signatures(
            sets, num_bands * rows_per_band
        )
        buckets = band_keys(signatures, num_bands).ravel()
        return {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": to_list_array(buckets, num_bands * np.arange(len(sets) + 1)),
        }

    ddl = "size bigint, digest binary, buckets array<bigint>"
    return with_kernel(texts_df, F.col("text"), lambda: hash_batch, ddl).drop("text")


def _build_candidate_groups(nodes_df: DataFrame) -> DataFrame:
    """Return distinct ``(hub, node)`` pairs linking each bucket's hub to its other members."""
    node_buckets_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    shared_buckets_df = materialize_aggregate(
        node_buckets_df.groupBy("bucket").count().where("count > 1"), "shared-buckets"
    )
    node_buckets_df = materialize_parquet(
        prefilter_for_join(node_buckets_df, shared_buckets_df, "bucket").join(
            shared_buckets_df, "bucket"
        ),
        "bucket-members",
    )
    collision_counts_df = node_buckets_df.groupBy("node").agg(
        F.sum("count").alias("reach")
    )
    hubs_df = (
        node_buckets_df.join(collision_counts_df, "node")
        .groupBy("bucket")
        .agg(F.min(struct(-F.col("reach"), "node"))["node"].alias("hub"))
    )
    members_df = node_buckets_df.join(
        materialize_aggregate(hubs_df, "hubs"), "bucket"
    ).where("node != hub")
    return members_df.select("hub", "node").distinct()


def _candidate_shingle_sets(
    texts_df: DataFrame, groups_df: DataFrame, width: int
) -> DataFrame:
    """Return ``(node, size, shingles)`` for candidate nodes, plus any prefilter false positives."""

    def compute_shingles(batch: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        sets = shingle_sets(batch, width)
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).view(np.int64)
        return {
            "size": sizes,
            "shingles": to_list_array(values, lengths_to_offsets(sizes)),
        }

    candidate_keys_df = groups_df.select(explode(array("hub", "node")).alias("doc"))
    candidates_df = (
        prefilter_for_join(texts_df, candidate_keys_df, "doc")
        .dropDuplicates(["doc"])
        .toDF("node", "text")
    )
    ddl = "size bigint, shingles array<bigint>"
    return with_kernel(
        candidates_df, F.col("text"), lambda: compute_shingles, ddl
    ).drop("text")


def _find_hub_edges(
    groups_df: DataFrame, sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(hub, node)`` pairs whose full shingle sets meet the Jaccard threshold."""
    overlap = F.size(array_intersect("shingles", "hub_shingles"))
    hub_sets_df = prefilter_for_join(
        sets_df.toDF("hub", "hub_size", "hub_shingles"), groups_df, "hub"
    )
    return (
        groups_df.join(prefilter_for_join(sets_df, groups_df, "node"), "node")
        .join(hub_sets_df, "hub")
        .where(similarity.is_met(overlap, F.col("size") + F.col("hub_size")))
        .select("hub", "node")
    )


def _find_remaining_edges(
    members_df: DataFrame, sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the roots of similar members of a group, as one forest per tile."""
    members_df = materialize_parquet(
        members_df.join(sets_df.select("node", "size"), "node"), "members"
    )
    members_df = _filter_unresolved_members(members_df)
    sets_df = prefilter_for_join(sets_df.select("node", "shingles"), members_df, "node")
    is_large = F.col("load") > 2 * similarity.block_shingles
    tiles_df = members_df.where(~is_large).selectExpr(
        "hub", "node", "root", "0L AS low", "0L AS high"
    )
    if not members_df.where(is_large).isEmpty():
        candidates_df = materialize_aggregate(
            _filter_by_overlap_bound(members_df.where(is_large), sets_df, similarity),
            "linkable",
        )
        tiles_df = tiles_df.unionByName(
            _assign_tiles(_filter_unresolved_members(candidates_df), similarity)
        )
    threshold_percent = similarity.percent

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        offsets = lengths_to_offsets(shingles.value_lengths().to_numpy())
        root_indices = cluster_similar_sets(
            shingles.flatten().to_numpy(), offsets, threshold_percent
        )
        return pa.table(
            {"root": tile["root"], "other": tile["root"].take(root_indices)}
        )

    schema = tiles_df.select("root", F.col("root").alias("other")).schema
    tile_sets_df = tiles_df.join(sets_df, "node").drop("node")
    return tile_sets_df.groupBy("hub", "low", "high").applyInArrow(
        find_tile_edges, schema
    )


def _total_load() -> Column:
    return F.sum(greatest("size", lit(_MIN_DOC_LOAD)))


def _filter_unresolved_members(members_df: DataFrame) -> DataFrame:
    """Keep members of groups that span multiple components, adding ``load`` and ``least_size``."""
    group_stats_df = members_df.groupBy("hub").agg(
        _total_load().alias("load"),
        F.min("size").alias("least_size"),
        (F.min("root") != F.max("root")).alias("is_mixed"),
    )
    unresolved_df = materialize_aggregate(
        group_stats_df.where("is_mixed").drop("is_mixed"), "mixed-circles"
    )
    return members_df.join(unresolved_df, "hub")


def _filter_by_overlap_bound(
    members_df: DataFrame, sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components in their group to match.

    The shared shingle count is an upper bound on the overlap with any member of another component.
    That member's set is at least as large as both the overlap and the smallest set in the group.
    """
    shingles_df = members_df.join(sets_df, "node")
    shingles_df = shingles_df.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    shingles_df = shingles_df.withColumn("shingle", xxhash64("hub", "shingle"))
    root_hash = xxhash64("root")
    shared_shingles_df = shingles_df.groupBy("shingle").agg(
        (F.min(root_hash) != F.max(root_hash)).alias("crosses")
    )
    shared_shingles_df = materialize_aggregate(
        shared_shingles_df.where("crosses").select("shingle"), "crossing-shingles"
    )
    size_sum = F.col("size") + greatest("least_size", "count")
    return (
        shingles_df.join(shared_shingles_df, "shingle", "semi")
        .groupBy("hub", "node", "root", "size", "least_size")
        .count()
        .where(similarity.is_met(F.col("count"), size_sum))
        .select("hub", "node", "root", "size")
    )


def _assign_tiles(members_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each group into blocks and replicate each member to its block's ``(low, high)`` tiles.

    The group's largest component gets its own blocks, which have negative ids and are never paired
    with each other. A very large cluster of duplicates is therefore compared only against the few
    members outside it.
    """
    component_loads_df = members_df.groupBy("hub", "root").agg(
        _total_load().alias("main_load")
    )
    largest_components_df = component_loads_df.groupBy("hub").agg(
        F.max(struct("main_load", "root")).alias("main")
    )
    num_main_blocks = ceil(F.col("main.main_load") / similarity.block_shingles)
    num_other_blocks = ceil(
        (F.col("load") - F.col("main.main_load")) / similarity.block_shingles
    )
    is_main = F.col("root") == F.col("main.root")
    node_hash = xxhash64("node")
    block_id = when(is_main, -1 - pmod(node_hash, num_main_blocks)).otherwise(
        pmod(node_hash, num_other_blocks)
    )
    paired_block_ids = sequence(
        when(is_main, 0).otherwise(-num_main_blocks), num_other_blocks - 1
    )
    return (
        members_df.join(
            materialize_aggregate(largest_components_df, "main-components"), "hub"
        )
        .select(
            "hub",
            "node",
            "root",
            block_id.alias("block"),
            explode(paired_block_ids).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("block", "partner")
    )
