"""CSV reading and writing that preserves numeric precision and special characters.

Missing values can only be written as empty fields, so null, NaN and empty strings are all read
back as null. All other values round-trip unchanged.
"""

import time
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from prepkit.functions.columns import array_lookup, quote, quote_all
from prepkit.operators.missing import normalize_missing
from prepkit.operators.reshape import reindex_by_columns
from prepkit.sources import files

# Multiline CSV files are not splittable and are each read by a single task, so keep them small.
ROWS_PER_FILE = 500_000

_CURRENT = "current"
_PENDING = "_pending-"
_PREVIOUS = "_previous-"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
# Ordered from narrowest to widest: a column gets the widest type found among its values.
_SPARK_TYPES = {
    "empty": "double",
    "integer": "bigint",
    "float": "double",
    "text": "string",
}
_BIGINT_DIGITS = 18


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory of CSV files with headers."""
    _build_writer(df).csv(output_dir)


def export_csv(df: DataFrame, export_dir: str) -> str:
    """Publish ``df`` to ``export_dir/current``, replacing any earlier export, and return that path.

    Data is written to a staging directory and renamed only on completion, so a failed run leaves
    the previous export intact. The replaced export is archived under a name that Spark's readers
    ignore. Nothing else in ``export_dir`` is modified.
    """
    spark = df.sparkSession
    run_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{export_dir}/{_PENDING}{run_id}"
    current_path = f"{export_dir}/{_CURRENT}"
    write_csv(df, staging_path)
    if files.exists(spark, f"{current_path}/_SUCCESS"):
        files.rename(spark, current_path, f"{export_dir}/{_PREVIOUS}{run_id}")
    files.rename(spark, staging_path, current_path)
    return current_path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with headers, failing on any record that does not match the schema.

    Without a ``schema``, types are inferred from all records as in :func:`infer_csv_columns`.
    Integers too long for a ``bigint`` are read as strings to avoid precision loss. The line
    separator is detected from the first header unless ``line_end`` is given. ``path`` may be an
    :func:`export_csv` directory.
    """
    if schema is None:
        exceeds_bigint = (col("inferred_type") == "integer") & (
            col("longest") > _BIGINT_DIGITS
        )
        safe_type = when(exceeds_bigint, "text").otherwise(col("inferred_type"))
        types_df = _infer_field_types(spark, path, line_end).select(
            "position", "column_name", safe_type
        )
        schema = ", ".join(
            f"{quote(name)} {_SPARK_TYPES[type_name]}"
            for _, name, type_name in sorted(types_df.collect())
        )
    return _read_csv_files(spark, path, line_end, schema)


def read_csv_fields(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read CSV files with headers, keeping every field as a raw string."""
    return _read_csv_files(spark, path, line_end)


def infer_csv_columns(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Return ``position``, ``inferred_type``, ``non_null`` and ``num_rows`` for each CSV column.

    The type is ``empty`` if all values are null, ``integer`` if all are optionally signed integers,
    ``float`` if all are decimal numbers, and ``text`` otherwise. All records are checked in one scan.
    """
    return _infer_field_types(spark, path, line_end).drop("longest")


def _build_writer(df: DataFrame) -> DataFrameWriter:
    # A record with a single empty field would be a blank line, which readers skip.
    null_value = '""' if len(df.columns) == 1 else ""
    return normalize_missing(df, empty_text=True).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        nullValue=null_value,
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def _read_csv_files(
    spark: SparkSession, path: str, line_end: str | None, schema: str | None = None
) -> DataFrame:
    if files.exists(spark, f"{path}/{_CURRENT}/_SUCCESS"):
        path = f"{path}/{_CURRENT}"
    if line_end is None:
        header = spark.read.text(path, lineSep="\n").first()
        line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    reader = spark.read.options(
        **_CSV_OPTIONS,
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path, schema)


def _infer_field_types(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    raw_df = read_csv_fields(spark, path, line_end)
    field = col("field")
    empty_rank, integer_rank, float_rank, text_rank = range(len(_SPARK_TYPES))
    type_rank = (
        when(field.isNull(), empty_rank)
        .when(~field.contains(".") & field.rlike(_INTEGER_PATTERN), integer_rank)
        .when(field.rlike(_DECIMAL_PATTERN), float_rank)
        .otherwise(text_rank)
    )
    columns_sql = ", ".join(quote_all(raw_df.columns))
    stats_df = (
        raw_df.selectExpr(f"posexplode(array({columns_sql})) AS (position, field)")
        .groupBy("position")
        .agg(
            F.max(type_rank).alias("kind"),
            count(field).alias("non_null"),
            count("*").alias("num_rows"),
            F.max(octet_length(field)).alias("longest"),
        )
    )
    return reindex_by_columns(
        stats_df, raw_df.columns, zero=["kind", "non_null", "num_rows"]
    ).select(
        "column_name",
        "position",
        array_lookup(list(_SPARK_TYPES), "kind").alias("inferred_type"),
        "non_null",
        "num_rows",
        "longest",
    )
