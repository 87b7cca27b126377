"""Document- and sentence-level toxicity scoring, trained on document-level labels.

A single insult makes a long document toxic, but averaging over its words would dilute the signal.
Each document is therefore modelled as a bag of sentences whose scores are combined with a noisy-OR,
which also identifies the offending sentences.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    count_if,
    desc,
    explode,
    lit,
    log,
    struct,
    when,
)

from prepkit.functions.columns import col
from prepkit.functions.draws import DEFAULT_SEED, random_long
from prepkit.llm.buffers import (
    utf8_char_offsets,
    group_offsets,
    to_list_array,
    offsets_to_row_indices,
    to_struct_array,
)
from prepkit.llm.frames import deduplicate_by_key, text_or_empty, with_kernel
from prepkit.llm.noisy_or import Bags, Sentences, fit_noisy_or
from prepkit.workspace import materialize_parquet

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5
# Critical value of the G-test for association between a feature and the label at p = 0.001.
MIN_G_STATISTIC = 10.83
# Minimum ratio of a feature's rate in toxic documents to its rate in clean ones.
MIN_LIFT = 3

_SCORES_SCHEMA = """
    score double, predicted int,
    offending_sentences array<struct<start: int, end: int, score: double>>"""


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted hashes of words and stems, their weights, and the bias shared by all sentences."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = 10_000,
    max_features: int = 5_000,
    penalty: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Training uses a seeded, stratified sample of at most ``max_documents`` whole documents, half
    per class, reweighted to the true class proportions. Spark ranks their words and stems by G
    statistic, and only occurrences of the top ``max_features`` are collected to the driver for
    fitting. ``penalty`` is the regularization strength for the least significant features, and
    decays with a feature's p-value.

    Null ids and labels are ignored, an id with any label of 1 is toxic, and documents are
    deduplicated by id. If either class has no examples, the model predicts nothing as toxic.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("y")
    )
    labels_df = labels_df.dropna().groupBy("id").agg((F.max("y") > 0).alias("label"))
    labels_df = materialize_parquet(labels_df, "labels")
    sort_key = random_long(["id"], seed, "toxicity")
    toxic_df, clean_df = (
        labels_df.where(condition).orderBy(sort_key, "id").limit(max_documents // 2)
        for condition in ("label", "NOT label")
    )
    texts_df = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sample_df = materialize_parquet(
        deduplicate_by_key(
            texts_df.join(broadcast(toxic_df.union(clean_df)), "id"), "id"
        ),
        "sample",
    )

    sample_counts, label_counts = (
        dict(df.groupBy("label").count().collect()) for df in (sample_df, labels_df)
    )
    if len(sample_counts) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    features, g_statistics = _select_features(
        sample_df, sample_counts[True], sample_counts[False], max_features
    )
    class_weights = [
        label_counts[label] / sample_counts[label] for label in (False, True)
    ]
    bags = _collect_bags(
        sample_df, features, np.array(class_weights) / min(class_weights)
    )
    weights, bias = fit_noisy_or(
        bags, penalty * np.exp((MIN_G_STATISTIC - g_statistics) / 2)
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= ``threshold``) and offending sentences.

    ``offending_sentences`` holds the start and end, in code points, and the score of each sentence
    scoring at least 0.5; a document predicted toxic always lists its highest-scoring sentence. Null
    texts and texts without words score 0, and identical texts get the same score. Does not shuffle.
    """
    kernel = partial(_score_batch, model=model, threshold=threshold)
    return with_kernel(docs, text_or_empty(text_column), lambda: kernel, _SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts as toxic, leaving the rest unchanged."""
    wrapped_df = docs.select(struct("*").alias("row"))
    kernel = partial(_score_batch, model=model, threshold=threshold)
    scored_df = with_kernel(
        wrapped_df,
        text_or_empty(F.col("row")[text_column]),
        lambda: kernel,
        _SCORES_SCHEMA,
    )
    return scored_df.where("predicted = 0").select("row.*")


def _score_batch(texts: pa.Array, model: ToxicityModel, threshold: float) -> dict:
    sentences = Sentences.of(texts)
    sentence_indices, feature_indices = sentences.find(model.features)
    logits = model.bias + np.bincount(
        sentence_indices, model.weights[feature_indices], len(sentences.document)
    )
    hazards = np.logaddexp(0, logits)
    scores = 1 - np.exp(-np.bincount(sentences.document, hazards, len(texts)))
    is_toxic = scores >= threshold
    sentence_scores = -np.expm1(-hazards)

    max_sentence_scores = np.zeros(len(texts))
    np.maximum.at(max_sentence_scores, sentences.document, sentence_scores)
    cutoffs = np.where(
        is_toxic,
        np.minimum(max_sentence_scores, SENTENCE_THRESHOLD),
        SENTENCE_THRESHOLD,
    )
    offending_indices = np.flatnonzero(sentence_scores >= cutoffs[sentences.document])
    doc_indices = sentences.document[offending_indices]
    char_offsets = utf8_char_offsets(sentences.data).astype(np.int32)
    doc_starts = char_offsets[sentences.text_bounds[doc_indices]]
    offending_sentences = to_struct_array(
        start=char_offsets[sentences.starts[offending_indices]] - doc_starts,
        end=char_offsets[sentences.ends[offending_indices]] - doc_starts,
        score=sentence_scores[offending_indices],
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return {
        "score": scores,
        "predicted": is_toxic.astype(np.int32),
        "offending_sentences": to_list_array(offending_sentences, offsets),
    }


def _select_features(
    sample_df: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity, sorted by hash, and their G statistics."""

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        sentences = Sentences.of(texts)
        doc_indices = sentences.document[sentences.feature_sentence]
        order = np.argsort(doc_indices, kind="stable")
        offsets = np.searchsorted(doc_indices[order], np.arange(len(texts) + 1))
        return {"features": to_list_array(sentences.features[order], offsets)}

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / (positives + negatives))).otherwise(0)
            for n in (positives, negatives)
        )
        return sum(terms)

    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    g_statistic = 2 * (
        log_likelihood(toxic_freq, clean_freq)
        + log_likelihood(num_toxic - toxic_freq, num_clean - clean_freq)
        - log_likelihood(lit(num_toxic), lit(num_clean))
    )
    top_features = (
        with_kernel(
            sample_df, F.col("text"), lambda: extract_features, "features array<bigint>"
        )
        .select("label", explode(array_distinct("features")).alias("feature"))
        .groupBy("feature")
        .agg(count_if("label").alias("toxic"), count_if(~F.col("label")).alias("clean"))
        .where(
            (toxic_freq * num_clean >= MIN_LIFT * clean_freq * num_toxic)
            & (g_statistic >= MIN_G_STATISTIC)
        )
        .select("feature", g_statistic.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _collect_bags(
    sample_df: DataFrame, features: np.ndarray, class_weights: np.ndarray
) -> Bags:
    """Collect the sampled sentences containing any of ``features``; the rest are only counted."""

    def extract_instances(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        sentences = Sentences.of(texts)
        sentence_indices, feature_indices = sentences.find(features)
        feature_offsets = group_offsets(sentence_indices)
        doc_indices = sentences.document[sentence_indices[feature_offsets[:-1]]]
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return {
            "marked": to_list_array(
                to_list_array(feature_indices.astype(np.int32), feature_offsets),
                offsets,
            ),
            "plain": np.bincount(sentences.document, minlength=len(texts))
            - np.diff(offsets),
        }

    schema = "marked array<array<int>>, plain bigint"
    instances_df = with_kernel(
        sample_df, F.col("text"), lambda: extract_instances, schema
    )
    table = instances_df.drop("text").toArrow().sort_by("id")
    labels = table["label"].to_numpy()
    matched_sentences = table["marked"].combine_chunks()
    instances = matched_sentences.flatten()
    return Bags(
        label=labels,
        weight=class_weights[labels.astype(int)],
        bag=np.append(
            offsets_to_row_indices(matched_sentences.offsets.to_numpy()),
            np.arange(len(labels)),
        ),
        copies=np.append(np.ones(len(instances)), table["plain"].to_numpy()),
        instance=offsets_to_row_indices(instances.offsets.to_numpy()),
        feature=instances.flatten().to_numpy(),
    )
