"""Exact substring deduplication with sharded suffix arrays (based on Lee et al., 2022).

Sharding by arbitrary blocks of documents would require merging every pair of shards. Shards are
content-defined instead, so the work scales linearly with the corpus:

1. Split texts into overlapping *segments*, each holding the consecutive windows that share an
   anchor (:mod:`prepkit.llm.anchors`). A segment whose anchor is unique contains no duplicates.
2. Deduplicate the remaining segments, keeping their counts, and partition them by anchor.
3. Build each shard's suffix array and LCP array, which make equal windows adjacent.
4. Split skewed anchors that exceed the shard size, such as common boilerplate, into several parts.
   Hash-partition each part's suffix array into the same number of slices, then merge
   corresponding slices by binary search.

Window length is measured in bytes or words (:mod:`prepkit.llm.units`). Hashes are only used to
partition the windows: every match is verified against the text itself.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from prepkit.functions.columns import unique_column_name
from prepkit.llm.anchors import ANCHOR_RUNS_SCHEMA, find_stretches
from prepkit.llm.buffers import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    group_offsets,
    to_list_array,
    offsets_to_row_indices,
    to_struct_array,
    find_true_runs,
)
from prepkit.llm.frames import (
    document_key,
    text_or_empty,
    with_struct_fields,
    with_kernel,
)
from prepkit.llm.suffix_array import merge_runs, sorted_windows
from prepkit.llm.units import ByteUnits, Unit, WordUnits
from prepkit.workspace import materialize_parquet

MIN_BYTES = 400
SHARD_BYTES = 2**18

# Each row is a half-open range [first, end) of repeated windows within a segment.
_REPEATS_SCHEMA = "digest binary, first bigint, end bigint"
# A segment's bytes from ``origin`` onward, with the starts and suffix ranks of the slice's windows.
_SLICES_SCHEMA = """
    anchor bigint, slice bigint, part bigint, digest binary, origin bigint, bytes binary,
    starts array<int>, ranks array<int>"""
_REMOVAL_SCHEMA = (
    "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
)
_FLAGS_SCHEMA = "flagged_spans array<struct<start: bigint, end: bigint, words: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    flag_words: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Adds ``removed_spans``, the maximal removed ranges as end-exclusive UTF-8 byte offsets;
    ``kept_bytes``, the remaining bytes; and ``kept_text``, where a partially removed character
    decodes as U+FFFD. All occurrences are removed, including overlapping ones and those within one
    document, but matches never cross document boundaries. Nothing is removed from null, empty or
    short texts. Duplicate rows count as repeats of each other.

    A long sequence of short words can repeat in fewer than ``min_bytes`` bytes. Set ``flag_words``
    to also flag, without removing, every repeated sequence of that many words. Words are compared
    exactly, ignoring the ASCII whitespace between them. This adds ``flagged_spans``: the maximal
    flagged ranges as byte offsets into the input, each with its word count in ``words``.
    """
    if min_bytes < 1:
        raise ValueError("a passage has at least one byte")
    if flag_words is not None and flag_words < 1:
        raise ValueError("a passage has at least one word")
    key_column = unique_column_name(docs, "key")
    spans_column = unique_column_name(docs, "spans")
    doc_key = document_key(id_column, text_column)
    text_bytes = text_or_empty(text_column).cast("binary")
    texts_df = docs.select(doc_key.alias("doc"), text_bytes.alias("text"))
    spans_df, schema = (
        _find_repeated_spans(texts_df, min_bytes, ByteUnits, shard_bytes, "removed"),
        _REMOVAL_SCHEMA,
    )
    if flag_words:
        flagged_df = _find_repeated_spans(
            texts_df, flag_words, WordUnits, shard_bytes, "flagged"
        )
        spans_df, schema = (
            materialize_parquet(spans_df.join(flagged_df, "doc", "full"), "passages"),
            f"{_REMOVAL_SCHEMA}, {_FLAGS_SCHEMA}",
        )
    spans_df = spans_df.select("doc", struct(*spans_df.columns[1:])).toDF(
        key_column, spans_column
    )

    @arrow_udf(schema)
    def apply_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for first, end in pairwise(
                group_offsets(flatten_bytes(texts)[1][:-1] // SLICE_BYTES)
            ):
                chunk = slice(first, end)
                fields = _remove_spans(
                    texts[chunk], pc.struct_field(spans[chunk], "removed")
                )
                if flag_words:
                    fields |= _flag_word_spans(
                        texts[chunk], pc.struct_field(spans[chunk], "flagged")
                    )
                yield to_struct_array(**fields)

    joined_df = docs.withColumn(key_column, doc_key).join(spans_df, key_column, "left")
    result_df = with_struct_fields(
        joined_df, apply_spans(text_bytes, spans_column), schema
    ).drop(key_column, spans_column)
    return result_df.withColumn("kept_text", text_or_empty("kept_bytes"))


def _find_repeated_spans(
    texts_df: DataFrame, length: int, unit: Unit, shard_bytes: int, output_column: str
) -> DataFrame:
    """Return each ``doc`` with repeats and its ``[start, end]`` unit spans in ``output_column``."""
    segments_df = _find_candidate_segments(texts_df, length, unit)
    repeats_df = _find_repeated_windows(segments_df, length, unit, shard_bytes)
    spans = collect_list(expr(f"array(start + first, start + end - 1 + {length})"))
    return materialize_parquet(
        segments_df.join(repeats_df, "digest")
        .groupBy("doc")
        .agg(spans.alias(output_column)),
        output_column,
    )


def _find_candidate_segments(texts_df: DataFrame, length: int, unit: Unit) -> DataFrame:
    """Return segments that may contain repeats: doc, start, anchor, copies, bytes, digest, size."""
    kernel = partial(find_stretches, length=length, unit=unit)
    anchor_runs_df = with_kernel(
        texts_df, col("text"), lambda: kernel, ANCHOR_RUNS_SCHEMA
    ).drop("text")
    anchor_runs_df = materialize_parquet(anchor_runs_df, "stretches").select(
        "doc", inline("stretches")
    )
    anchors_df = anchor_runs_df.groupBy("anchor").agg(
        expr("count(*) > 1 OR max(recurs) AS is_shared")
    )
    shared_anchors_df = materialize_parquet(
        anchors_df.where("is_shared").select("anchor"), "shared-anchors"
    )
    candidates_df = (
        anchor_runs_df.join(shared_anchors_df, "anchor", "semi")
        .groupBy("doc")
        .agg(collect_set(struct("start", "windows", "anchor")).alias("stretches"))
        .withColumn("stretches", sort_array("stretches"))
    )
    distinct_df = texts_df.groupBy("doc").agg(
        F.first("text").alias("text"), count("*").alias("copies")
    )
    doc_type = texts_df.schema["doc"].dataType.simpleString()
    schema = f"doc {doc_type}, copies bigint, start int, anchor bigint, bytes binary"
    extract = partial(_extract_segments, length=length, unit=unit)
    segments_df = distinct_df.join(candidates_df, "doc").mapInArrow(extract, schema)
    digest = unhex(substring(sha2("bytes", 256), 1, 32))
    return materialize_parquet(
        segments_df.withColumns({"digest": digest, "size": F.length("bytes")}),
        "segments",
    )


def _find_repeated_windows(
    segments_df: DataFrame, length: int, unit: Unit, shard_bytes: int
) -> DataFrame:
    """Return the ranges of repeated windows in each distinct segment."""
    sizes_df = segments_df.select("anchor", "digest", "size").distinct()
    sizes_df = materialize_parquet(
        sizes_df.groupBy("anchor").agg(F.sum("size").alias("size")), "anchor-sizes"
    )
    total_bytes, max_anchor_bytes = (
        size or 0 for size in sizes_df.agg(F.sum("size"), F.max("size")).first()
    )
    part_counts_df = sizes_df.select(
        "anchor", ceil(col("size") / shard_bytes).alias("parts")
    )
    salted_df = (
        segments_df.groupBy("anchor", "digest", "bytes")
        .agg(F.sum("copies").alias("copies"))
        .join(
            materialize_parquet(part_counts_df.where("parts > 1"), "large-anchors"),
            "anchor",
            "left",
        )
        .withColumn("part", coalesce(pmod(xxhash64("digest"), "parts"), lit(0)))
    )
    shard = pmod(xxhash64("anchor", "part"), total_bytes // shard_bytes + 1).alias(
        "shard"
    )
    repeats_df = (
        salted_df.select(shard, "digest", "copies", "bytes")
        .groupBy("shard")
        .applyInArrow(
            lambda table: _find_repeats_in_shard(table, length, unit), _REPEATS_SCHEMA
        )
    )
    if max_anchor_bytes > shard_bytes:
        repeats_df = repeats_df.union(
            salted_df.where("parts > 1")
            .groupBy("anchor", "part")
            .applyInArrow(
                lambda table: _partition_windows(table, length, unit), _SLICES_SCHEMA
            )
            .groupBy("anchor", "slice")
            .applyInArrow(
                lambda table: _find_repeats_across_parts(table, length, unit),
                _REPEATS_SCHEMA,
            )
        )
    return materialize_parquet(repeats_df, "repeats")


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, unit: Unit
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = unit(batch["text"])
        row_indices = offsets_to_row_indices(batch["stretches"].offsets.to_numpy())
        starts, window_counts, anchors = (
            f.to_numpy() for f in batch["stretches"].flatten().flatten()
        )
        unit_starts = units.bounds[row_indices] + starts
        byte_starts, byte_ends = units.byte_spans(
            unit_starts, unit_starts + window_counts + (length - 1)
        )
        for first, end in pairwise(
            group_offsets(np.cumsum(byte_ends - byte_starts) // SLICE_BYTES)
        ):
            chunk = slice(first, end)
            yield (
                batch.select(["doc", "copies"])
                .take(row_indices[chunk])
                .append_column("start", pa.array(starts[chunk]))
                .append_column("anchor", pa.array(anchors[chunk]))
                .append_column(
                    "bytes",
                    _copy_spans(units.data, byte_starts[chunk], byte_ends[chunk]),
                )
            )


def _copy_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([data[start:end].tobytes() for start, end in spans], pa.binary())


def _index_segments(
    segments: ByteUnits | WordUnits, length: int
) -> tuple[np.ndarray, ...]:
    """Return the segment offsets and :func:`sorted_windows` for windows that fit in a segment."""
    text = segments.symbols()
    offsets = segments.bounds
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(text))
    return offsets, *sorted_windows(text, remaining >= length, length)


def _build_repeats_table(
    table: pa.Table,
    is_repeated: np.ndarray,
    offsets: np.ndarray,
    origins: np.ndarray | int = 0,
) -> pa.Table:
    starts, ends = find_true_runs(is_repeated, offsets)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    digests = table["digest"].take(row_indices)
    base_offsets = (offsets[:-1] - origins)[row_indices]
    return pa.table(
        {"digest": digests, "first": starts - base_offsets, "end": ends - base_offsets}
    )


def _find_repeats_in_shard(table: pa.Table, length: int, unit: Unit) -> pa.Table:
    offsets, starts, group_bounds = _index_segments(
        unit(table["bytes"].combine_chunks()), length
    )
    has_copies = np.repeat(table["copies"].to_numpy() > 1, np.diff(offsets))
    group_sizes = np.diff(group_bounds)
    is_repeated = np.zeros_like(has_copies)
    is_repeated[starts] = has_copies[starts] | np.repeat(group_sizes > 1, group_sizes)
    return _build_repeats_table(table, is_repeated, offsets)


def _partition_windows(table: pa.Table, length: int, unit: Unit) -> pa.Table:
    """Hash-partition one anchor part's distinct windows into slices, consistently across parts."""
    units = unit(table["bytes"].combine_chunks())
    offsets, starts, group_bounds = _index_segments(units, length)
    unit_hashes, starts = units.hashes(), starts[group_bounds[:-1]]
    window_hashes = [
        xxhash.xxh32_intdigest(unit_hashes[start : start + length])
        for start in starts.tolist()
    ]
    num_parts = table["parts"][0].as_py()
    bucket_ids = (np.searchsorted(offsets, starts, "right") - 1) * num_parts + np.array(
        window_hashes
    ) % num_parts
    ranks = np.lexsort((starts, bucket_ids))
    starts, bucket_offsets = starts[ranks], group_offsets(bucket_ids[ranks])
    row_indices, slice_ids = np.divmod(
        bucket_ids[ranks[bucket_offsets[:-1]]], num_parts
    )
    first_starts = starts[bucket_offsets[:-1]]
    last_starts = starts[bucket_offsets[1:] - 1]
    return pa.table(
        {
            **{
                name: table[name].take(row_indices)
                for name in ("anchor", "part", "digest")
            },
            "slice": slice_ids,
            "origin": first_starts - offsets[row_indices],
            "bytes": _copy_spans(
                units.data, *units.byte_spans(first_starts, last_starts + length)
            ),
            "starts": to_list_array(
                (starts - first_starts[offsets_to_row_indices(bucket_offsets)]).astype(
                    np.int32
                ),
                bucket_offsets,
            ),
            "ranks": to_list_array(ranks.astype(np.int32), bucket_offsets),
        }
    )


def _find_repeats_across_parts(table: pa.Table, length: int, unit: Unit) -> pa.Table:
    units = unit(table["bytes"].combine_chunks())
    text, offsets = units.symbols(), units.bounds
    starts, ranks = (table[name].combine_chunks() for name in ("starts", "ranks"))
    row_indices = offsets_to_row_indices(starts.offsets.to_numpy())
    part_ids = table["part"].to_numpy()[row_indices]
    order = np.lexsort((ranks.flatten().to_numpy(), part_ids))
    positions = (offsets[row_indices] + starts.flatten().to_numpy())[order]
    runs = np.split(positions, group_offsets(part_ids[order])[1:-1])
    return _build_repeats_table(
        table, merge_runs(text, runs, length), offsets, table["origin"].to_numpy()
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
    """Remove each text's ``[start, end]`` byte spans, which may overlap."""
    data, offsets = flatten_bytes(texts)
    is_removed = _coverage_mask(spans, offsets)
    starts, ends = find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[offsets_to_row_indices(span_offsets)]
    removed_spans = to_struct_array(start=starts - text_starts, end=ends - text_starts)
    kept_bytes = to_binary_array(
        data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return {
        "removed_spans": to_list_array(removed_spans, span_offsets),
        "kept_bytes": kept_bytes,
    }


def _flag_word_spans(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
    """Merge each text's ``[start, end]`` word spans and convert them to byte offsets."""
    words = WordUnits(texts)
    word_starts, word_ends = find_true_runs(
        _coverage_mask(spans, words.bounds), words.bounds
    )
    span_offsets = np.searchsorted(word_starts, words.bounds)
    text_starts = words.text_bounds[offsets_to_row_indices(span_offsets)]
    byte_starts, byte_ends = words.byte_spans(word_starts, word_ends)
    flagged_spans = to_struct_array(
        start=byte_starts - text_starts,
        end=byte_ends - text_starts,
        words=word_ends - word_starts,
    )
    return {"flagged_spans": to_list_array(flagged_spans, span_offsets)}


def _coverage_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the batch's units covered by one of their text's ``[start, end]`` spans."""
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    batch_spans = (
        spans.flatten().flatten().to_numpy().reshape(-1, 2) + text_starts[:, None]
    )
    is_covered = np.zeros(offsets[-1], bool)
    for start, end in batch_spans.tolist():
        is_covered[start:end] = True
    return is_covered
