"""Partitioned JDBC reads of a database table or query."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from prepkit.functions.columns import columns_of_type

SETTING_PREFIX = "spark.prepkit.jdbc"
DEFAULT_CONNECTIONS = 8
FETCH_SIZE = 10_000
_NUM_PROBE_RANGES = 64


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``properties`` are passed to the JDBC driver."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "Database":
        """Build a ``Database`` from the ``spark.prepkit.jdbc.<name>.*`` config keys.

        ``url`` is required; ``user``, ``password`` and any other keys become JDBC properties.
        """
        prefix = f"{SETTING_PREFIX}.{name}."
        settings = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in settings:
            raise ValueError(f"set {prefix}url to the JDBC address of the database")
        return cls(settings.pop("url"), settings)

    def quote(self, name: str) -> str:
        """Quote ``name`` as an identifier in this database's SQL dialect."""
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def scan(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read ``source`` with a bounded fetch size, using one connection per predicate."""
        fetch_options = {"fetchsize": str(FETCH_SIZE)}
        if self.url.startswith("jdbc:mysql"):
            # Without a cursor, MySQL ignores the fetch size and sends the entire result set.
            fetch_options["useCursorFetch"] = "true"
        properties = {**fetch_options, **self.properties}
        return spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


def read_jdbc(
    spark: SparkSession,
    database: Database,
    *,
    table: str | None = None,
    query: str | None = None,
    split_by: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read a whole ``table``, or the result of a SQL ``query``.

    The read is range-partitioned into up to ``connections`` tasks on ``split_by``, which defaults
    to the first integer column. Partition bounds are based on row counts from the database, so
    gaps, duplicates and outlier keys do not cause skew. The first and last ranges are open-ended
    and the first includes null keys, so every row is read exactly once.
    """
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    source = table or f"({query.strip().rstrip(';')}) source_rows"
    predicates = None
    if not split_by:
        split_by = next(
            iter(columns_of_type(database.scan(spark, source), IntegralType)), None
        )
    if split_by:
        key = database.quote(split_by)
        bounds = _compute_partition_bounds(spark, database, source, key, connections)
        if bounds:
            inner_predicates = [
                f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
            ]
            predicates = [
                f"({key} < {bounds[0]} OR {key} IS NULL)",
                *inner_predicates,
                f"{key} >= {bounds[-1]}",
            ]
    return database.scan(spark, source, predicates)


def _compute_partition_bounds(
    spark: SparkSession, database: Database, source: str, key: str, num_partitions: int
) -> list[int]:
    """Return key bounds that split ``source`` into at most ``num_partitions`` balanced ranges."""

    def query_key_ranges(
        condition: str, bucket_expr: str | None = None
    ) -> list[_KeyRange]:
        stats_query = f"""(
            SELECT MIN(k) AS low_key, MAX(k) AS high_key, COUNT(*) AS num_rows
            FROM (SELECT {key} AS k, {bucket_expr or 0} AS b FROM {source} WHERE {condition}) keyed
            {"GROUP BY b" if bucket_expr else ""}) counted"""
        stats_df = database.scan(spark, stats_query)
        return sorted(
            _KeyRange(*map(int, row)) for row in stats_df.collect() if row[-1]
        )

    pending_ranges = query_key_ranges(f"{key} IS NOT NULL")
    if not pending_ranges:
        return []
    low, high, row_count = pending_ranges[0]
    distinct_count_query = (
        f"(SELECT COUNT(DISTINCT {key}) AS num_keys FROM {source}) counted"
    )
    if (
        high - low < 2 * row_count
        and database.scan(spark, distinct_count_query).first()[0] == row_count
    ):
        # Dense, unique keys such as auto-increment IDs can be split into equal-width ranges.
        return sorted(
            {
                low + (high - low + 1) * i // num_partitions
                for i in range(1, num_partitions)
            }
        )
    rows_per_partition = row_count / num_partitions
    bounds: list[int] = []
    cumulative_rows = 0
    while pending_ranges:
        low, high, row_count = pending_ranges.pop(0)
        if low < high and row_count > rows_per_partition / 2:
            bucket_width = (high - low) // _NUM_PROBE_RANGES + 1
            bucket_bounds = range(low + bucket_width, high + 1, bucket_width)
            when_clauses = " ".join(
                f"WHEN {key} < {bound} THEN {n}"
                for n, bound in enumerate(bucket_bounds)
            )
            pending_ranges[:0] = query_key_ranges(
                f"{key} BETWEEN {low} AND {high}", f"CASE {when_clauses} ELSE -1 END"
            )
            continue
        if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
            bounds.append(low)
        cumulative_rows += row_count
    return bounds
