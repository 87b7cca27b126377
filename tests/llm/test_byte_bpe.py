"""Tests comparing byte-level BPE with ``tiktoken`` and ``tokenizers`` run on whole texts."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from prepkit.llm.byte_bpe import (
    ID_TYPE,
    decode,
    encode,
    unpack_token_ids,
    load_tokenizer,
)
from prepkit.llm.reports import MULTILINGUAL_VOCABULARY, token_round_trip
from tests.llm.corpus import EDGE_CASE_ROWS, documents, tally, vocabulary_path
from tests.support import read_source_pandas

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"  \n\t'sStaé1.!_\x1c\x85\xa0\u3000\u0301²日🙂",
    "'ll",
    "re",
    "<|endoftext|>",
    "мир",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(vocabulary_path(MULTILINGUAL_VOCABULARY))


@pytest.fixture(scope="module")
def by_ranks():
    lines = Path(vocabulary_path(MULTILINGUAL_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_ids_offsets_and_round_trip(spark, tokenizer, by_ranks):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(500)]
    unicode_text = "".join(
        f"a{chr(code_point)}"
        for code_point in range(0x80, 0x32400, 7)
        if code_point >> 11 != 0x1B
    )
    rows = [
        *enumerate([*random_texts, unicode_text, "x" * 20_000, " " * 20_000]),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'stale' AS n_tokens")
    result_df = decode(encode(docs_df, tokenizer), tokenizer).withColumn(
        "ids", unpack_token_ids("token_ids")
    )
    assert tally(result_df).total() == len(rows)
    for row in result_df.collect():
        text = row.text or ""
        assert row.ids == by_ranks(text) and row.n_tokens == len(row.ids)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, row.decoded_bytes) == (text, text.encode())


def test_decode_handles_truncated_characters_unknown_ids_and_null(
    table, tokenizer, by_ranks
):
    ids = by_ranks("a\U00013000")
    packed_ids = [
        np.array(part, ID_TYPE).tobytes() for part in (ids[:-1], ids[-1:], [2**31])
    ]
    encoded_df = table(zip([*packed_ids, None]), "token_ids binary")
    head, tail, unknown, null = decode(encoded_df, tokenizer).collect()
    assert (head.decoded_bytes + tail.decoded_bytes).decode() == "a\U00013000"
    assert [row.decoded_text for row in (head, unknown, null)] == [
        "a\ufffd",
        "\ufffd",
        "",
    ]


def test_empty_table(spark, tokenizer):
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode(
            documents(spark, []), load_tokenizer(vocabulary_path("word_bpe_49k.json"))
        )


def test_round_trip_report_matches_reference(spark, sample_dir, by_ranks):
    texts = read_source_pandas(sample_dir, "documents").set_index("doc_id").text
    for row in token_round_trip(spark, sample_dir).collect():
        text = texts[row.doc_id]
        assert (
            row.ids_sha256
            == hashlib.sha256(np.array(by_ranks(text), ID_TYPE)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.covered_chars == len(text)
