"""Tests for batches that contain only blank text or invalid UTF-8."""

import numpy as np
import pyarrow as pa
import pytest

from prepkit.llm.anchors import find_stretches
from prepkit.llm.byte_bpe import encode, load_tokenizer
from prepkit.llm.minhash import shingle_sets
from prepkit.llm.reports import TRAINING_VOCABULARY
from prepkit.llm.secret_scan import frequent_words, scan_secrets
from prepkit.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import vocabulary_path


@pytest.mark.parametrize("texts", [[""], ["", " \n"]])
def test_blank_texts_have_no_shingles_and_no_windows(texts):
    assert [len(shingles) for shingles in shingle_sets(pa.array(texts), 5)] == [
        0
    ] * len(texts)
    assert find_stretches(pa.array(texts), 400)["stretches"].to_pylist() == [[]] * len(
        texts
    )


def test_handles_partition_with_only_null_or_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8: it ends with a truncated multibyte character.
    docs_df = spark.range(0, 2, 1, 2).selectExpr(
        "if(id = 0, NULL, string(X'61E2')) AS text"
    )
    scanned_df = scan_secrets(docs_df, frequent_words(docs_df))
    scored_df = score_toxicity(
        scanned_df, ToxicityModel(np.array([1]), np.array([9.0]), -9.0)
    )
    encoded_df = encode(
        scored_df, load_tokenizer(vocabulary_path(TRAINING_VOCABULARY)), round_trip=True
    )
    actual = encoded_df.select("secrets", "predicted", "decoded_bytes").collect()
    assert actual == [([], 0, b""), ([], 0, "a\N{REPLACEMENT CHARACTER}".encode())]
