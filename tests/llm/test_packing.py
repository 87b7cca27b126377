"""Tests for sum-of-squares bin packing and for round-tripping documents through sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from prepkit.llm.byte_bpe import ID_TYPE, load_tokenizer
from prepkit.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from prepkit.llm.reports import TRAINING_VOCABULARY, pack_documents, packing_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, vocabulary_path


def assert_gapless(pieces, capacity):
    fill_levels = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id]
        fill_levels[piece.sequence_id] += piece.length
    assert max(fill_levels.values()) <= capacity
    return fill_levels


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(
            n * n
            for level, n in Counter(fill_levels.values()).items()
            if 0 < level < 20
        )

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    fill_levels = Counter()
    for length in (rng.randint(1, 20) for _ in range(200)):
        candidate_ids = [
            n for n in range(len(fill_levels) + 1) if fill_levels[n] + length <= 20
        ]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({n: length})) for n in candidate_ids
        )
        sequence_id, offset = packer.place(length)
        assert sequence_id in candidate_ids and offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
        assert sum_of_squares(fill_levels) == min_cost


@pytest.mark.parametrize("length", [0, 21])
def test_rejects_empty_or_oversized_piece(length):
    with pytest.raises(ValueError):
        SumOfSquaresPacker(20).place(length)


def test_documents_round_trip_through_packed_sequences(table):
    lengths = [0, 7, 8, 15, 700, *random.Random(1).choices(range(12), k=150)]
    tokens_by_doc = {
        n: list(range(1_000 * n + 2, 1_000 * n + 2 + size))
        for n, size in enumerate(lengths)
    }
    rows = [
        (n, np.array(tokens, ID_TYPE).tobytes() or None)
        for n, tokens in tokens_by_doc.items()
    ]
    encoded_df = table(rows, "doc_id bigint, token_ids binary")
    encoded_df = encoded_df.selectExpr(
        "*", "'x' AS start", "'x' AS offset", "'x' AS _lane", "'x' AS _at"
    )
    packed_df = pack_pieces(
        split_into_pieces(encoded_df, 8, end_id=1), 8, lane_pieces=100
    )
    assert_gapless(packed_df.collect(), 8)
    reconstructed = defaultdict(dict)
    for row in assemble_sequences(packed_df, 8, pad_id=999).collect():
        tokens = np.frombuffer(row.token_ids, ID_TYPE).tolist()
        assert tokens[row.n_tokens :] == [999] * (8 - row.n_tokens)
        for offset, length, doc_id, start in row.pieces:
            reconstructed[doc_id].update(
                enumerate(tokens[offset : offset + length], start)
            )
    assert reconstructed == {
        n: dict(enumerate([*tokens, 1])) for n, tokens in tokens_by_doc.items()
    }


def test_packs_edge_case_documents_without_losing_tokens(spark):
    tokenizer = load_tokenizer(vocabulary_path(TRAINING_VOCABULARY))
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for start in range(0, len(ids), 2_048):
            piece = ids[start : start + 2_048]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    pieces = pack_documents(documents(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    assert_gapless(pieces, 2_048)


def test_packing_efficiency_exceeds_96_percent(spark, larger_sample_dir):
    fill_levels = assert_gapless(
        packing_plan(spark, larger_sample_dir).collect(), 2_048
    )
    assert fill_levels.total() / (2_048 * len(fill_levels)) > 0.96


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_placement_is_stable_under_downstream_transformations(table):
    pieces_df = table([(n, 1 + n * 37 % 60) for n in range(400)], "n int, length int")
    packed_df = pack_pieces(pieces_df, 64, lane_pieces=100)
    all_rows = sorted(packed_df.collect())
    assert packed_df.where("n % 3 = 0").orderBy("n").collect() == all_rows[::3]
    assert sorted(packed_df.repartition("n").collect()) == all_rows
