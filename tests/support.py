"""Shared test helpers."""

import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from prepkit.sources.catalog import table_path
from prepkit.statements import expand_references

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(expand_references(sql)))


def read_source_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a source table into pandas without using Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pandas()


def to_pandas(df: DataFrame, index: str | list[str] | None = None) -> pd.DataFrame:
    """Convert ``df`` to pandas, indexed and sorted by the unique key ``index`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index, verify_integrity=True).sort_index() if index else pdf


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, rtol: float = 1e-7
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared within ``rtol``, and null is distinct from NaN.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            # Values near zero need an absolute tolerance, but it would mask errors in tiny p-values.
            atol = 0 if name == "p_value" else rtol * 1e-3
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rtol, atol=atol, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
