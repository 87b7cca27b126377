"""Write a job's output tables."""

import logging
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame

from prepkit.workspace import scratch_folder, side_by_side

# Tables that contain only row counts. Their contents are also logged.
_COUNT_TABLES = (
    "split_shapes",
    "flagged_rows",
    "outliers_removed",
    "rows_per_fips",
    "homes_per_status",
)

_log = logging.getLogger(__name__)


class JobResult(Protocol):
    """The interface of results returned by ``run_*`` functions."""

    def tables(self) -> dict[str, DataFrame]:
        """Return the job's output tables, keyed by name."""


Result = TypeVar("Result", bound=JobResult)


def write_result(result: Result, tables_dir: str | None) -> Result:
    """Write all tables of ``result`` with :func:`write_tables` and return ``result``."""
    write_tables(result.tables(), tables_dir)
    return result


def write_tables(tables: dict[str, DataFrame], tables_dir: str | None) -> None:
    """Write each table to ``tables_dir/<name>`` as Parquet, and log the output directory.

    Defaults to a new directory under ``spark.checkpoint.dir``. Never overwrites existing tables.
    """
    spark = next(iter(tables.values())).sparkSession
    output_dir = tables_dir or scratch_folder(spark, "tables")

    def write_table(name: str) -> None:
        df, path = tables[name], f"{output_dir}/{name}"
        df.write.parquet(path)
        if _log.isEnabledFor(logging.INFO):
            written_df = df.sparkSession.read.schema(df.schema).parquet(path)
            _log.info(
                "%s: %s",
                name,
                written_df.take(20) if name in _COUNT_TABLES else written_df.count(),
            )

    side_by_side(spark, write_table, tables)
    _log.info("tables are in %s", output_dir)
