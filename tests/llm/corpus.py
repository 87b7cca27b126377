"""Small test corpora with edge-case rows. All text is synthetic."""

import os
import random
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from prepkit.workspace import local_table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """
    id doc node root count size key row digest draw lane bucket a.b _key _fields _place _draw _alive
    _digest _group _word _mask _lane _bucket _spans _verdict _at _before
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words, some with accented characters."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ra", "té", "vo", "ün", "pe", "do", "fi"]
    separators = [" "] * 8 + [". ", "\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c"),
    (1004, "Short Text"),
    (1005, "short text"),
    (1006, "ÉCOLE 日本語 🙂\x00end"),
    (1007, "école 日本語 🙂\x00END"),
    (None, generate_text(9001, 90)),
    (None, generate_text(9002, 90)),
    (None, None),
    (1008, generate_text(9003, 90)),
    (1008, generate_text(9004, 90)),
    *[(1009, generate_text(9005, 90))] * 12,
    (-1010, generate_text(9006, 60_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows.

    A map column and the ``CONFLICTING_COLUMN_NAMES`` columns are added as passthrough columns.
    """
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit(1), lit(2))
    }
    return (
        local_table(spark, rows, "doc_id bigint, text string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def tally(df: DataFrame, *columns: str) -> Counter:
    """Assert that the passthrough columns are unchanged and return row counts by ``columns``."""
    rows = df.collect()
    assert all(
        row[name] == name and row.tags == {1: 2}
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
    return Counter(tuple(row[name] for name in columns) for row in rows)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
