"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, then exact and near duplicates, then redacts secrets, tokenizes and packs
the rest. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory
(see :mod:`prepkit.llm.reports`), and every stage but the last preserves its input columns.
See :mod:`prepkit.llm` for how edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from prepkit.functions.columns import unique_column_name
from prepkit.llm.exact_dedup import drop_exact_duplicates
from prepkit.llm.near_dedup import drop_near_duplicates
from prepkit.llm.reports import fit_toxicity, pack_documents, read_corpus
from prepkit.llm.secret_scan import frequent_words, redact_secrets
from prepkit.llm.toxicity import drop_toxic
from prepkit.workspace import materialize_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model fitted on the labelled data in ``sf_dir``.

    Null and empty texts are kept.
    """
    return drop_toxic(docs, fit_toxicity(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and update ``n_chars`` where the text changed."""
    hash_col = unique_column_name(docs, "before")
    redacted = redact_secrets(
        docs.withColumn(hash_col, xxhash64("text")), frequent_words(docs)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = xxhash64("text") != col(hash_col)
        n_chars = when(is_changed, length).otherwise(col("n_chars"))
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per segment with its token ids and position.

    A null or empty text produces one token.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
