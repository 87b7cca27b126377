"""Reports that run each corpus operator on a data directory, replacing large outputs with digests.

The directory holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic, ...),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each stored as
``<name>.parquet``. Reports are small enough to retain and to diff across runs or corpus releases.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from prepkit.llm.byte_bpe import encode, load_tokenizer
from prepkit.llm.chat import INSTRUCT, format_conversations, parse_instruct_turns
from prepkit.llm.exact_dedup import mark_exact_duplicates, text_digest
from prepkit.llm.frames import text_or_empty
from prepkit.llm.near_dedup import mark_near_duplicates
from prepkit.llm.neighbours import nearest_neighbours
from prepkit.llm.packing import split_into_pieces, pack_pieces
from prepkit.llm.secret_scan import SECRET_PATTERNS, frequent_words, scan_secrets
from prepkit.llm.sharding import write_shards
from prepkit.llm.substring_dedup import remove_repeated_passages
from prepkit.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from prepkit.sources.catalog import table_path

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 1
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
PASSAGE_WORDS = 50

# DuckDB equivalent of exact_duplicates.
EXACT_DUPLICATES_SQL = """
    WITH digests AS (
        SELECT doc_id, sha256(translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS text_sha256
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
        doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
    FROM digests
    WINDOW equals AS (PARTITION BY text_sha256)
"""


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from the data directory with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _load_named_tokenizer(filename: str, tokenizer_dir: str | None) -> Tokenizer:
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, holding out a third of the labels by ``doc_id`` checksum."""
    train_labels_df = read_corpus(spark, data_dir, "labels").where(~_is_held_out())
    return train_toxicity(read_corpus(spark, data_dir), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    scored_df = score_toxicity(
        read_corpus(spark, data_dir), fit_toxicity(spark, data_dir)
    )
    held_out = _is_held_out().alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", "predicted", "offending_sentences"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    marked_df = mark_near_duplicates(read_corpus(spark, data_dir))
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def chat_digests(turns_df: DataFrame, **options) -> DataFrame:
    """Format conversations, then recover the turns and loss mask from the output alone.

    Returns one row per conversation: the turn count, a SHA-256 of each turn's role and text lines,
    the length and SHA-256 of the unescaped text under the loss mask, and the formatted length.
    SHA-256 is sequential, so a conversation's parts are streamed through one task in small batches.
    """
    parts_df = format_conversations(turns_df, INSTRUCT, **options)
    digest_ddl = """
        n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
        formatted_chars bigint"""
    schema = StructType([parts_df.schema["conv_id"], *StructType.fromDDL(digest_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        conversations = groupby(rows, lambda row: row["conv_id"])
        results = (
            {"conv_id": conv_id, **_digest_chat(parts)}
            for conv_id, parts in conversations
        )
        while chunk := list(islice(results, 1_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(digest_partition, schema)


def _digest_chat(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in parse_instruct_turns(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = INSTRUCT.unescape(part["formatted"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``SECRET_PATTERNS`` match counts and digest, and all secret spans.

    A pattern's span covers the whole match, so the span of an assignment includes the key name.
    """
    docs_df = read_corpus(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["match_start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(docs_df, frequent_words(docs_df)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("credentials.guess_bits").alias("max_guess_bits"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much substring deduplication removes per document, and a digest of the rest.

    ``n_repeated_words`` counts the words in repeats of at least ``PASSAGE_WORDS`` words, including
    repeats that have too few bytes to be removed.
    """
    num_bytes = octet_length(text_or_empty("text")).cast("bigint")
    num_words = aggregate(
        "flagged_spans.words", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return remove_repeated_passages(
        read_corpus(spark, data_dir), flag_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        num_words.alias("n_repeated_words"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, whether it is kept, and its text digest."""
    marked_df = mark_exact_duplicates(read_corpus(spark, data_dir))
    digest = text_digest("text").alias("text_sha256")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = vectors_df.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest_neighbours(vectors_df, queries_df, NUM_NEIGHBOURS)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, and its last token offset.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer = _load_named_tokenizer(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    last_token_end = coalesce(try_element_at("token_ends", lit(-1)), lit(0))
    return encode(read_corpus(spark, data_dir), tokenizer, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        last_token_end.cast("bigint").alias("covered_chars"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into 40 shards of equal row counts and return the written manifest."""
    text_bytes = text_or_empty("text").cast("binary")
    return write_shards(read_corpus(spark, data_dir), NUM_SHARDS, shards_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None, *, with_ids: bool = True
) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's placement and checksum.

    Token ids are included if ``with_ids`` is true.
    """
    tokenizer = _load_named_tokenizer(TRAINING_VOCABULARY, tokenizer_dir)
    encoded_df = encode(docs_df.select("doc_id", "text"), tokenizer, offsets=False)
    pieces_df = split_into_pieces(encoded_df, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces_df = pieces_df.withColumn("ids_crc32", crc32("token_ids"))
    metadata_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_columns = ["token_ids"] if with_ids else []
    packed_df = pack_pieces(
        pieces_df.select(*metadata_columns, *payload_columns), SEQUENCE_TOKENS
    )
    return packed_df.select(
        *metadata_columns, "sequence_id", "offset", *payload_columns
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of every document piece in the 2,048-token sequences."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir, with_ids=False)
