"""CSV exports of the source tables. Each returns its output, read back with the table's schema."""

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators.reshape import move_keys_first
from prepkit.sources.catalog import CUSTOMERS, PROPERTIES, SCHEMAS, to_ddl, scan_table
from prepkit.sources.csv import export_csv, read_csv
from prepkit.workspace import scratch_folder


def export_table(
    spark: SparkSession, data_dir: str, table_name: str, export_dir: str | None
) -> DataFrame:
    """Export a source table to ``export_dir``, overwriting any previous export there."""
    export_dir = export_dir or scratch_folder(spark, f"{table_name}-export")
    path = export_csv(scan_table(spark, data_dir, table_name), export_dir)
    return read_csv(spark, path, to_ddl(SCHEMAS[table_name]), line_end="\n")


def export_customers(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write a new export of the customer table and return it with ``customer_id`` first."""
    return move_keys_first(
        export_table(spark, data_dir, CUSTOMERS, export_dir), ["customer_id"]
    )


def export_properties(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write a new export of the full property table and return it as read back from the files."""
    return export_table(spark, data_dir, PROPERTIES, export_dir)
