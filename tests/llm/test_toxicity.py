"""Tests for the toxicity model: held-out accuracy, sentence spans and edge cases."""

import math
import os

import pytest

from prepkit.llm.reports import toxicity_scores
from prepkit.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, tally
from tests.support import read_source_pandas, to_pandas

# The toxic word and its inflections are synthetic.
TOXIC_WORDS = ["grobnak", "Grobnaks", "grobnakish"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark, table):
    rows = [
        (
            n,
            generate_text(n, 60)
            + TOXIC_WORDS[n % 3] * (n < 30)
            + " "
            + generate_text(500 + n, 40),
        )
        for n in range(200)
    ]
    labels = [(n, int(n < 30)) for n in range(200)]
    labels += [
        (None, 1),
        (0, 0),
        (31, None),
        (1001, 1),
        (1002, 0),
        (1009, 0),
        (1009, 0),
        (777, 1),
    ]
    return train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), table(labels, LABELS_SCHEMA)
    )


def test_single_toxic_sentence_flags_long_document_and_reports_span(spark, model):
    sentence = "Té “GROBNAKERY” ün"
    text = generate_text(700, 30_000) + f"! {sentence}? " + generate_text(701, 50)
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert row.predicted == 1 and 0.7 <= row.score <= 1
    assert [text[span.start : span.end] for span in row.offending_sentences] == [
        sentence
    ]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    docs = documents(spark, [(1, "ka lo"), (3, "ka lo. ka lo. ka lo")])
    scores = dict(score_toxicity(docs, model).select("doc_id", "score").collect())
    assert math.isclose(scores[3], 1 - (1 - scores[1]) ** 3, rel_tol=1e-6)


def test_edge_case_rows_are_non_toxic_and_retained(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (5, "you grobnak")]).selectExpr(
        "*", "'mine' AS score"
    )
    score_counts = tally(score_toxicity(docs, model), "doc_id", "score")
    assert (
        score_counts[1001, 0.0]
        == score_counts[1002, 0.0]
        == score_counts[1003, 0.0]
        == 1
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    columns = "doc_id", "text", "score"
    assert tally(filtered_df, *columns) == tally(
        docs.where("NOT doc_id <=> 5"), *columns
    )


def test_model_trained_without_labels_scores_zero(spark, table):
    untrained_model = train_toxicity(documents(spark, []), table([], LABELS_SCHEMA))
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "grobnak")]), untrained_model)
        .first()
        .score
        == 0
    )


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = to_pandas(toxicity_scores(spark, data_dir))
    held_out = scores[scores.held_out].merge(read_source_pandas(data_dir, "labels"))
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.02
