"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prepkit.llm.reports import repeated_passages
from prepkit.llm.substring_dedup import remove_repeated_passages
from prepkit.llm.suffix_array import lcp_array, merge_runs, suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, tally


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30), st.integers(1, 6)
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    data = bytes(pattern * repeats)
    text = np.frombuffer(data, np.uint8)
    suffixes = suffix_array(text)
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(text, suffixes).tolist() == [0, *expected_lcp]


def test_merge_runs_flags_windows_duplicated_across_runs():
    text = np.frombuffer(b"a\0bbcca\0ddccee", np.uint8)
    runs = [np.array([0, 2, 4]), np.array([6, 8]), np.array([10, 12])]
    assert np.flatnonzero(merge_runs(text, runs, 2)).tolist() == [0, 4, 6, 10]


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    results = Counter()
    for (doc_id, _), data in zip(rows, texts):
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, ",".join(map(str, boundaries)), kept_bytes] += 1
    return results


def summarize_span_removal(spark, rows, length, **options):
    cleaned_df = remove_repeated_passages(documents(spark, rows), length, **options)
    boundaries_expr = "array_join(flatten(transform(removed_spans, s -> array(s.start, s.end))), ',') edges"
    return tally(
        cleaned_df.selectExpr("*", boundaries_expr), "doc_id", "edges", "kept_bytes"
    )


def test_removes_only_duplicate_passages_of_at_least_400_bytes(spark):
    at_threshold, below_threshold = (
        "".join(random.Random(n).choices("abcdef", k=n)) for n in (400, 399)
    )
    texts = [
        f"<{at_threshold}>" + generate_text(1, 100),
        generate_text(2, 100) + f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
        generate_text(3, 100) + "|" + generate_text(3, 100),
        "z" * 401,
        "y" * 400,
        "ab" * 3_000,
        "é" + generate_text(4, 120),
        "ĩ" + generate_text(4, 120),
        at_threshold[:200],
        at_threshold[200:],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert summarize_span_removal(spark, rows, 400) == brute_force(rows, 400)


def test_finds_all_matches_when_anchors_span_shards(spark):
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(80)]
    assert summarize_span_removal(spark, rows, 14, shard_bytes=1_024) == brute_force(
        rows, 14
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 256, 65_536, 2**32 - 1]), min_size=1),
    st.integers(1, 6),
)
def test_suffix_and_lcp_arrays_match_brute_force_for_uint32(pattern, repeats):
    data = pattern * repeats
    text = np.array(data, np.uint32)
    suffixes = suffix_array(text)
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(text, suffixes).tolist() == [0, *expected_lcp]


def test_merge_runs_orders_uint32_symbols_by_value():
    text = np.array([1, 2, 256, 513, 3, 256], np.uint32)
    runs = [np.arange(4), np.array([4, 5])]
    assert np.flatnonzero(merge_runs(text, runs, 1)).tolist() == [2, 5]


def brute_force_flags(rows, length):
    matches_by_doc = [
        list(re.finditer(rb"\S+", (text or "").encode())) for _, text in rows
    ]
    tokens_by_doc = [[word[0] for word in words] for words in matches_by_doc]
    windows_by_doc = [
        [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]
        for tokens in tokens_by_doc
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    results = Counter()
    for (doc_id, _), words, windows in zip(rows, matches_by_doc, windows_by_doc):
        flagged_mask = np.zeros(len(words), bool)
        for i, window in enumerate(windows):
            if window_counts[window] > 1:
                flagged_mask[i : i + length] = True
        runs = np.flatnonzero(
            np.diff(flagged_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [f"{words[a].start()}:{words[b - 1].end()}:{b - a}" for a, b in runs]
        results[doc_id, ",".join(spans)] += 1
    return results


def flags(spark, rows, length, **options):
    flagged_df = remove_repeated_passages(
        documents(spark, rows), flag_words=length, **options
    )
    spans_expr = (
        "transform(flagged_spans, s -> concat_ws(':', s.start, s.end, s.words))"
    )
    return tally(
        flagged_df.selectExpr("*", f"array_join({spans_expr}, ',') listed"),
        "doc_id",
        "listed",
    )


def test_flags_only_duplicate_passages_of_at_least_50_words(spark):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    texts = [
        f"< {at_threshold} > {generate_text(3, 100)}",
        generate_text(4, 100) + "\r\n\t".join(at_threshold.split()),
        at_threshold.upper(),
        f"< {below_threshold} >",
        f"( {below_threshold} )",
        f"{generate_text(5, 55)} | {generate_text(5, 55)}",
        "z " * 51,
        "y " * 50,
        "x" * 1_000,
        " ".join(at_threshold.split()[:25]),
        " ".join(at_threshold.split()[25:]),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert flags(spark, rows, 50) == brute_force_flags(rows, 50)


def test_finds_all_matches_when_word_anchors_span_shards(spark):
    rng = random.Random(6)
    words = ["a ", "a\n", "ab ", "ab  "]
    rows = [(n, "".join(rng.choices(words, k=rng.randint(0, 90)))) for n in range(80)]
    assert flags(spark, rows, 14, shard_bytes=1_024) == brute_force_flags(rows, 14)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_nothing_is_flagged_without_words(spark, rows):
    assert flags(spark, rows, 1) == Counter((doc_id, "") for doc_id, _ in rows)


def test_report_counts_repeated_words_below_byte_removal_threshold(spark, tmp_path):
    short_text, long_text = (
        " ".join(f"{stem}{n}" for n in range(60)) for stem in ("w", "lengthy")
    )
    rows = [
        (1, f"one {short_text}"),
        (2, f"{short_text} two"),
        (3, long_text),
        (4, long_text),
        (5, generate_text(7, 200)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_rows = sorted(repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_repeated_words for row in report_rows] == [60, 60, 60, 60, 0]
    assert [row.n_removed for row in report_rows] == [
        0,
        0,
        len(long_text),
        len(long_text),
        0,
    ]
    expected_bytes = [b"" if text == long_text else text.encode() for _, text in rows]
    assert [row.kept_sha256 for row in report_rows] == [
        hashlib.sha256(data).hexdigest() for data in expected_bytes
    ]
