"""Detect and redact secrets: fixed-format values and hard-to-guess credentials.

Regex patterns match keys and digests. Passwords have no fixed format, only a context such as
``pwd: ...``, and many values in such contexts are placeholders. :mod:`prepkit.llm.guess_cost`
distinguishes real passwords from placeholders.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepkit.functions.columns import col, quote
from prepkit.llm.buffers import iter_slices
from prepkit.llm.frames import limit_arrow_batch_size, text_or_empty, with_kernel
from prepkit.llm.guess_cost import GuessCostEstimator
from prepkit.workspace import materialize_parquet

# Secret kind -> (regex whose only capture group is the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
CREDENTIAL = "credential"
_CREDENTIAL_KEY_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret)[_-]?key"
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))"""
# Contexts in which a credential is expected: key-value pairs, authorization headers and URLs.
CONTEXT_PATTERNS = (
    rf"""(?i:{_CREDENTIAL_KEY_PATTERN})["']?[ \t]*(?::=|=>|[:=])[ \t]*{_CREDENTIAL_VALUE_PATTERN}""",
    rf"(?i:authorization: *(?:bearer|basic)) +{_CREDENTIAL_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]+)@",
)
# About a million guesses: above the cost of a placeholder, below that of nearly any real password.
MIN_BITS = 20.0
DICTIONARY_WORDS = 30_000
MASK = "********"

_COUNT_SLICE_BYTES = 4 * 1024**2
_FINDINGS_SCHEMA = """
    secrets array<struct<kind: string, start: int, end: int, match_start: int>>,
    credentials array<struct<start: int, end: int, guess_bits: double, patterns: array<string>>>,
    redacted_text string"""


def frequent_words(
    docs_df: DataFrame, num_words: int = DICTIONARY_WORDS, *, text_column: str = "text"
) -> list[str]:
    """Return the ``num_words`` most frequent words of 3 to 24 letters, as a guessing dictionary."""
    word_counts_df = (
        limit_arrow_batch_size(docs_df.select(text_or_empty(text_column)))
        .mapInArrow(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg((-F.sum("count")).alias("order"))
        .select("order", "word")
    )
    top_words_df = materialize_parquet(
        word_counts_df.orderBy("order", "word").limit(num_words), "dictionary"
    )
    return [word for _, word in sorted(top_words_df.collect())]


def scan_secrets(
    docs_df: DataFrame,
    dictionary: Sequence[str] = (),
    *,
    min_bits: float = MIN_BITS,
    text_column: str = "text",
) -> DataFrame:
    """Scan texts for secrets, adding ``secrets``, ``credentials`` and ``redacted_text`` columns.

    ``secrets`` lists the leftmost non-overlapping matches of each of the ``SECRET_PATTERNS``. It
    also lists, with kind ``credential``, each value matched by ``CONTEXT_PATTERNS`` whose guess
    cost is at least ``min_bits``. ``credentials`` lists all context matches, including weak ones,
    with their guess cost and segment kinds. ``redacted_text`` replaces each contiguous run of
    secret characters with one mask.

    Spans are code point offsets, end exclusive. For an assignment, ``match_start`` is the offset of
    the key name and ``start`` that of the secret; for other kinds the two are equal. Secrets are
    sorted by ``match_start``, then kind.

    Null and empty texts have no findings and are left unchanged; duplicate rows get the same
    results. No shuffle is required.
    """
    broadcast_words = docs_df.sparkSession.sparkContext.broadcast(list(dictionary))
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))
    scanned_df = with_kernel(
        docs_df,
        text_or_empty(text_column),
        lambda: _Scanner(broadcast_words.value, min_bits, schema),
        _FINDINGS_SCHEMA,
    )
    return scanned_df.withColumn(
        "redacted_text", coalesce("redacted_text", col(text_column))
    )


def redact_secrets(
    docs_df: DataFrame,
    dictionary: Sequence[str] = (),
    *,
    min_bits: float = MIN_BITS,
    text_column: str = "text",
) -> DataFrame:
    """Return all rows, with the secrets found by :func:`scan_secrets` masked in the text column."""
    row_without_text = struct("*").withField(quote(text_column), lit("")).alias("row")
    wrapped_df = docs_df.select(row_without_text, col(text_column).alias("text"))
    scanned_df = scan_secrets(wrapped_df, dictionary, min_bits=min_bits)
    redacted_row = F.col("row").withField(quote(text_column), F.col("redacted_text"))
    return scanned_df.select(redacted_row.alias("row")).select("row.*")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        texts
        for batch in batches
        for texts in iter_slices(batch[0], _COUNT_SLICE_BYTES)
    ):
        tokens, counts = (
            pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
        )
        words = pc.utf8_lower(pc.ascii_trim(tokens, string.punctuation))
        lengths = pc.utf8_length(words).to_numpy()
        is_word = pc.and_(pc.utf8_is_alpha(words), (lengths >= 3) & (lengths <= 24))
        yield pa.record_batch({"word": words, "count": counts}).filter(is_word)
    pa.default_memory_pool().release_unused()


class _Scanner:
    """Per-task secret scanner. Only texts that pass an Arrow regex prefilter reach Python."""

    def __init__(
        self, words: Sequence[str], min_bits: float, schema: pa.Schema
    ) -> None:
        self.guesser = GuessCostEstimator(words)
        self.min_bits = min_bits
        self.schema = schema
        self.anything = "|".join(
            [*(pattern for pattern, _ in SECRET_PATTERNS.values()), *CONTEXT_PATTERNS]
        )

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        candidate_mask = pc.match_substring_regex(texts, self.anything).to_pylist()
        rows = [
            self._scan(texts[i].as_py()) if is_candidate else ([], [], None)
            for i, is_candidate in enumerate(candidate_mask)
        ]
        return {
            f.name: pa.array(column, f.type)
            for f, column in zip(self.schema, zip(*rows))
        }

    def _scan(self, text: str) -> tuple[list, list, str]:
        secrets = [
            (kind, *match.span(1), match.start())
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        credentials = []
        for match in re.finditer("|".join(CONTEXT_PATTERNS), text, re.ASCII):
            span = match.span(match.lastindex)
            guess_bits, segments = self.guesser.cheapest(match[match.lastindex])
            credentials.append(
                (*span, guess_bits, [segment.kind for segment in segments])
            )
            if guess_bits >= self.min_bits:
                secrets.append((CREDENTIAL, *span, span[0]))
        secrets.sort(key=lambda secret: secret[3])

        parts, cursor = [], 0
        for start, end in sorted(secret[1:3] for secret in secrets):
            if start > cursor or not parts:
                parts += [text[cursor:start], MASK]
            cursor = max(cursor, end)
        return secrets, credentials, "".join(parts) + text[cursor:]
