"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm is online: it tracks only the number of open sequences at each fill level, and places
each piece where it minimizes the sum of the squares of those counts. Keeping the counts balanced
across levels means that later pieces nearly always find an exact fit. Pieces are randomly
partitioned into lanes, which are packed independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
)

from prepkit.functions.columns import col, unique_column_name
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.llm.buffers import to_struct_array
from prepkit.llm.byte_bpe import ID_TYPE
from prepkit.llm.frames import with_random_keys, with_struct_fields
from prepkit.workspace import materialize_parquet

PIECES_PER_LANE = 2**14
_PIECES_PER_SPLIT = 32
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


class SumOfSquaresPacker:
    """Online bin packer that tracks the open sequences of one lane by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open_at: list[list[int]] = [[] for _ in range(capacity)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset. Ties go to the fullest sequence."""
        max_level = self.capacity - length
        if length < 1 or max_level < 0:
            raise ValueError(f"a piece of {length} tokens does not fit {self.capacity}")
        # Incrementing a count n adds 2n + 1 to the sum of squares; decrementing subtracts 2n - 1.
        # Empty and full sequences are not counted.
        source_counts = self.counts[1 : max_level + 1]
        cost_delta = 2.0 * self.counts[length:] + 1
        cost_delta[max_level] = 0
        cost_delta[1:] -= np.where(source_counts > 0, 2 * source_counts - 1, -np.inf)
        level = max_level - int(cost_delta[::-1].argmin())

        if level:
            self.counts[level] -= 1
            sequence_id = self.open_at[level].pop()
        else:
            sequence_id, self.opened = self.opened, self.opened + 1
        if level < max_level:
            self.counts[level + length] += 1
            self.open_at[level + length].append(sequence_id)
        return sequence_id, level


def split_into_pieces(encoded_df: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's ``token_ids`` and split every ``capacity`` tokens.

    Returns one row per piece, with its ids in ``token_ids`` and new ``start``, ``length`` and
    ``doc_tokens`` columns. A document that fits in one sequence is not split; a null or empty
    document becomes a single-token piece.
    """
    id_bytes = ID_TYPE.itemsize
    end_token = lit(np.array([end_id], ID_TYPE).tobytes())
    num_tokens = expr(f"length(token_ids) DIV {id_bytes}")
    pieces_df = encoded_df.withColumn(
        "token_ids", concat(coalesce("token_ids", lit(b"")), end_token)
    )
    pieces_df = pieces_df.withColumns({"doc_tokens": num_tokens, "start": lit(0)})
    offset_column = unique_column_name(pieces_df, "at")
    # Each slice copies its source value, so split very long documents into coarse chunks first.
    for step in (capacity * _PIECES_PER_SPLIT, capacity):
        chunk = expr(
            f"substring(token_ids, {offset_column} * {id_bytes} + 1, {step * id_bytes})"
        )
        pieces_df = pieces_df.withColumn(
            offset_column, explode(sequence(lit(0), num_tokens - 1, lit(step)))
        )
        pieces_df = pieces_df.withColumns(
            {"token_ids": chunk, "start": F.col("start") + col(offset_column)}
        ).drop(offset_column)
    return pieces_df.withColumn("length", num_tokens)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    *,
    longest_first: bool = True,
    lane_pieces: int = PIECES_PER_LANE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Every row is placed exactly once, including duplicates, and each sequence is filled contiguously
    from offset 0. Lengths must be between 1 and ``capacity``. Sequence ids are unique but not
    consecutive. ``pieces_df`` is materialized, so select only the columns needed downstream.

    Each lane holds about ``lane_pieces`` pieces. With ``longest_first`` they are packed by
    descending length, so short pieces fill the sequences still open at the end; otherwise they are
    packed in a seeded random order. Only their lengths leave the JVM.
    """
    pieces_df = materialize_parquet(pieces_df.drop("sequence_id", "offset"), "pieces")
    key_column = unique_column_name(pieces_df, "draw")
    lane_column = unique_column_name(pieces_df, "lane")
    keyed_df, sizes_df = with_random_keys(
        pieces_df, key_column, F.col("length"), f"packing:{seed}"
    )
    num_lanes = sizes_df.count() // lane_pieces + 1

    @arrow_udf(_PLACEMENT_SCHEMA)
    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_lane = packer = None
        for lane_ids, lengths in batches:
            sequence_ids, offsets = np.empty((2, len(lane_ids)), np.int64)
            for i, (lane_id, length) in enumerate(
                zip(lane_ids.to_pylist(), lengths.to_pylist())
            ):
                if lane_id != current_lane:
                    current_lane = lane_id
                    packer = SumOfSquaresPacker(capacity)
                local_sequence_id, offsets[i] = packer.place(length)
                sequence_ids[i] = local_sequence_id * num_lanes + lane_id
            yield to_struct_array(sequence_id=sequence_ids, offset=offsets)

    sort_keys = [desc("length"), key_column] if longest_first else [key_column]
    # Hash partitioning would put several lanes in some partitions and leave a third of them empty.
    partitioned_df = keyed_df.withColumn(
        lane_column, pmod(key_column, num_lanes).cast("int")
    ).repartitionById(num_lanes, lane_column)
    # Each placement depends on all previous rows, so Spark must not reorder or skip any.
    placement = pack.asNondeterministic()(lane_column, "length")
    return with_struct_fields(
        partitioned_df.sortWithinPartitions(lane_column, *sort_keys),
        placement,
        _PLACEMENT_SCHEMA,
    ).drop(key_column, lane_column)


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int, *, id_column: str = "doc_id"
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Each row has ``token_ids`` padded to ``capacity``, ``n_tokens`` and ``pieces``. ``pieces`` lists
    the offset, length, document id and start of each piece in order, which a trainer can use to
    mask cross-document attention.
    """
    placement = struct("offset", "length", col(id_column).alias("id"), "start").alias(
        "place"
    )
    sorted_pieces = sort_array(collect_list(struct(placement, "token_ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    pad_token = lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * ID_TYPE.itemsize, pad_token).alias("token_ids"),
            "n_tokens",
            F.col("parts.place").alias("pieces"),
        )
    )
