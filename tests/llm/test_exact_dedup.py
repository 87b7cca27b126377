"""Tests comparing exact deduplication with Python and SQL reference implementations."""

from collections import Counter, defaultdict

import pytest

from prepkit.llm.exact_dedup import (
    FILTER_BITS,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from prepkit.llm.reports import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    tally,
)
from tests.support import assert_same_table, get_final_plan, run_sql

COMMON_PREFIX = generate_text(1, 200)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, COMMON_PREFIX + "a"),
    (2, COMMON_PREFIX + "b"),
    (3, COMMON_PREFIX + "A"),
    (None, COMMON_PREFIX + "b"),
]
IDS_BY_TEXT = defaultdict(list)
for doc_id, text in ROWS:
    IDS_BY_TEXT[ascii_lower(text)].append(doc_id)
KEPT_ID_BY_TEXT = {
    text: max(set(ids) - {None}, default=None) for text, ids in IDS_BY_TEXT.items()
}


@pytest.mark.parametrize("filter_bits", [FILTER_BITS, 3])
def test_duplicate_groups_are_independent_of_filter_size(spark, filter_bits):
    docs_df = documents(spark, ROWS).selectExpr("*", "'stale' AS keep_id")
    marked_df = mark_exact_duplicates(docs_df, filter_bits=filter_bits)
    normalized_rows = [(doc_id, ascii_lower(text)) for doc_id, text in ROWS]
    assert tally(marked_df, "doc_id", "keep_id", "group_size", "kept") == Counter(
        (
            doc_id,
            KEPT_ID_BY_TEXT[text],
            len(IDS_BY_TEXT[text]),
            doc_id == KEPT_ID_BY_TEXT[text],
        )
        for doc_id, text in normalized_rows
    )


def test_keeps_one_row_per_text_without_python_udfs(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    row_counts = tally(deduped_df, "text", "doc_id")
    assert row_counts.total() == len(KEPT_ID_BY_TEXT)
    assert {ascii_lower(text): doc_id for text, doc_id in row_counts} == KEPT_ID_BY_TEXT
    assert not [
        keyword
        for keyword in ("Python", "InArrow", "Pandas")
        if keyword in get_final_plan(deduped_df)
    ]


def test_unique_ids_skip_tie_break_window(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(1, "Same"), (2, "same"), (3, "some")])
    )
    assert tally(deduped_df, "doc_id") == Counter([(2,), (3,)])
    assert "Window" not in get_final_plan(deduped_df)


def test_empty_table(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(larger_sample_dir, EXACT_DUPLICATES_SQL)
    assert_same_table(exact_duplicates(spark, larger_sample_dir), expected)
