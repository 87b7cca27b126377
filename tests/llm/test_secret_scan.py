"""Tests for guess cost estimation and secret scanning. All passwords and keys are synthetic."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prepkit.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, character_bits
from prepkit.llm.reports import secret_findings
from prepkit.llm.secret_scan import frequent_words, redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, tally
from tests.support import read_source_pandas

GUESSER = GuessCostEstimator(["horse", "battery"])


def test_detects_each_pattern_kind():
    value = "B@ttery1987-06-23zxcvbnm#Q9xyxyxyxyxy"
    assert [(s.kind, value[s.start : s.end]) for s in GUESSER.cheapest(value)[1]] == [
        ("word", "B@ttery"),
        ("date", "1987-06-23"),
        ("keyboard", "zxcvbnm"),
        ("brute_force", "#Q9"),
        ("repeat", "xyxyxyxyxy"),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["horse", "2019", "qwe", "aa", "7", "İ", "!", "P4ss"]),
        max_size=5,
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(fragments):
    value = "".join(fragments)
    patterns = list(GUESSER.patterns(value))

    @cache
    def min_cost(start):
        ends = range(start + 1, len(value) + 1)
        candidates = [(end, sum(map(character_bits, value[start:end]))) for end in ends]
        candidates += [
            (match.end, match.bits) for match in patterns if match.start == start
        ]
        return min(
            (SEGMENT_BITS + bits + min_cost(end) for end, bits in candidates), default=0
        )

    assert GUESSER.cheapest(value)[0] == pytest.approx(min_cost(0))


def test_scan_reports_secret_kinds_and_spans(spark):
    expected = {
        "🙂 Token = '0123456789abcdef77'": [
            (kind, "0123456789abcdef77") for kind in ("assign", "hex", "credential")
        ],
        "AKIA0123456789ABC AKIA0123456789ABCD": [("access", "AKIA0123456789ABCD")],
        "api_key: xxxxxxxxxxxxxxxx": [("assign", "xxxxxxxxxxxxxxxx")],
        "token=secret = longenoughvalue, ſecret=aaaaaaaaaaaaa": [],
        "password=changeme pwd: Password123 pwd=qwertyuiop": [],
        'pwd: "gT5#k 9!z" db://me:Zk8$wq1v@host': [
            ("credential", value) for value in ("gT5#k 9!z", "Zk8$wq1v")
        ],
        "word " * 200_000 + "pwd=Zk8$wq1v": [("credential", "Zk8$wq1v")],
    }
    docs = documents(spark, enumerate(expected)).selectExpr("*", "1 AS secrets")
    for row in scan_secrets(docs).collect():
        assert [(s.kind, row.text[s.start : s.end]) for s in row.secrets] == expected[
            row.text
        ]


def test_redaction_masks_only_secrets_and_is_idempotent(spark):
    raw_text = "é secret=0123456789abcdef77; pwd=Zk8$wq1v"
    masked_text = "é secret=********; pwd=********"
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, raw_text)]).selectExpr(
        "*", "1 AS redacted_text"
    )
    redacted_df = redact_secrets(redact_secrets(docs))
    assert redacted_df.columns == docs.columns
    expected_df = documents(spark, [*EDGE_CASE_ROWS, (1, masked_text)])
    assert tally(redacted_df, "doc_id", "text") == tally(expected_df, "doc_id", "text")


def test_frequent_words_ranks_by_corpus_frequency(spark):
    docs = documents(
        spark, [(1, "Été, été. fig pear"), (2, None), (3, "pear (été) ab a1b2 kiwi")]
    )
    assert frequent_words(docs, 3) == ["été", "pear", "fig"]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, frequent_words(docs)).collect() == []


def test_report_spans_full_assignment_but_redaction_masks_only_value(spark, tmp_path):
    rows = [
        (1, "🙂 Token = '0123456789abcdef77'"),
        (2, "api_key: xxxxxxxxxxxx password=xxxxxxxxxxx"),
        (3, "pwd=secret=AKIA0123456789ABCD"),
        (4, None),
    ]
    docs = documents(spark, rows).select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    findings = sorted(secret_findings(spark, str(tmp_path)).collect())
    base_spans = [
        "assign:2:29,hex:11:29",
        "assign:0:21",
        "assign:4:29,access:11:29",
        "",
    ]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans]
    assert [row.base_sha256 for row in findings] == digests
    counts = [(row.n_assign, row.n_access, row.n_hex) for row in findings]
    assert counts == [(1, 0, 1), (1, 0, 0), (1, 1, 0), (0, 0, 0)]
    assert findings[2].spans == "assign:4:29,credential:4:29,access:11:29"
    assert [row.text for row in sorted(redact_secrets(docs).collect())] == [
        "🙂 Token = '********'",
        "api_key: ******** password=xxxxxxxxxxx",
        "pwd=********",
        None,
    ]


def test_report_matches_regex_reference(spark, larger_sample_dir):
    key_names = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""(?ai)({key_names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    texts = read_source_pandas(larger_sample_dir, "documents").set_index("doc_id").text
    rows = secret_findings(spark, larger_sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
