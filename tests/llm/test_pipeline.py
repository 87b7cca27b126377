"""Tests for each corpus pipeline stage. The toxic word and the password are synthetic."""

import pytest

import corpus_pipeline
from prepkit.workspace import materialize_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, tally

CLEAN_ROWS = [(n, generate_text(n, 80)) for n in range(100)]
TOXIC_ROWS = [
    (n, generate_text(n, 40) + "grobnak " + generate_text(n + 50, 40))
    for n in range(100, 120)
]
DUPLICATE_AND_SECRET_ROWS = [
    (200, CLEAN_ROWS[0][1]),
    (201, CLEAN_ROWS[1][1] + "tail"),
    (202, "log in with pwd=Zk8$wq1v93 now"),
]


@pytest.fixture
def folder(spark, table, tmp_path):
    def write_inputs(rows, labels):
        docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        table(labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_previous_stage_output(spark, folder):
    data_dir = folder(
        CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_AND_SECRET_ROWS + EDGE_CASE_ROWS,
        [(n, n // 100) for n in range(120)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dropped = {
        "toxicity": {(n,): 1 for n, _ in TOXIC_ROWS},
        "exact_dedup": {(0,): 1, (1001,): 1, (None,): 1, (1004,): 1, (1009,): 11},
        "near_dedup": {(201,): 1},
        "secret_scan": {},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize_parquet(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes
        assert (
            tally(input_docs, "doc_id") - tally(docs, "doc_id")
            == expected_dropped[name]
        )
    redacted_row = docs.where("doc_id = 202").first()
    assert (redacted_row.text, redacted_row.n_chars) == (
        "log in with pwd=******** now",
        28,
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert chunks_df.where("start = 0").count() == docs.count()


def test_near_dedup_removes_duplicate_rows_and_keeps_texts_without_words(spark):
    deduplicated_df = corpus_pipeline.remove_near_copies(
        spark, documents(spark, EDGE_CASE_ROWS), ""
    )
    assert tally(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        set(EDGE_CASE_ROWS) - {(1005, "short text")}, 1
    )


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).collect() == []
