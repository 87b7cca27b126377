"""Table reshaping: drop, cast, union, unpivot and reindex."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from prepkit.functions.columns import (
    measure,
    columns_except,
    quote,
    quote_all,
    require_columns,
)
from prepkit.functions.features import format_plain_decimal
from prepkit.workspace import local_table


def drop_columns(
    df: DataFrame, columns: Sequence[str], *, strict: bool = True
) -> DataFrame:
    """Drop columns. If ``strict``, raise on an unknown column instead of silently ignoring it."""
    if strict:
        require_columns(df, columns, "dropping columns")
    return df.drop(*columns)


def move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the key columns to the front."""
    return df.selectExpr(*quote_all([*keys, *columns_except(df, keys)]))


def cast_codes_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric codes to strings so that downstream steps treat them as categorical."""
    return df.withColumns(
        {name: format_plain_decimal(measure(name)) for name in columns}
    )


def melt(df: DataFrame, id_columns: Sequence[str], value_name: str) -> DataFrame:
    """Unpivot all columns except ``id_columns``, dropping rows with a missing ID or value."""
    unpivoted_df = df.unpivot(
        quote_all(id_columns),
        quote_all(columns_except(df, id_columns)),
        "_column",
        value_name,
    )
    return unpivoted_df.drop("_column").dropna(
        subset=quote_all([*id_columns, value_name])
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``value`` rows, keyed by their ``position`` in ``columns``.

    Grouping by position handles any number of columns in one scan with one small aggregate, whereas
    an aggregate per column would quickly become too wide for whole-stage code generation.
    """
    casts_sql = ", ".join(f"double({name})" for name in quote_all(columns))
    unpivoted_df = df.selectExpr(
        *quote_all(keep), f"posexplode(array({casts_sql})) AS (position, value)"
    )
    return unpivoted_df.withColumn("value", measure("value"))


def unpivot_categorical_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``(column_name, value)`` rows, casting the values to string."""
    string_casts = [
        f"CAST({quote(name)} AS STRING) AS {quote(name)}" for name in columns
    ]
    return df.selectExpr(*quote_all(keep), *string_casts).unpivot(
        quote_all(keep), quote_all(columns), "column_name", "value"
    )


def reindex_by_columns(
    df: DataFrame, columns: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Reindex a result that is unique by ``position`` to one row per column, with ``column_name``.

    Columns absent from ``df`` get a row with 0 in the counts listed in ``zero`` and null elsewhere.
    """
    column_names_df = local_table(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return reindex_by_keys(df, column_names_df, ["position"], zero)


def reindex_by_keys(
    df: DataFrame, index_df: DataFrame, keys: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Left join a small, fixed ``index_df`` to ``df``, so that every expected key has a row.

    The keys of ``df`` must be unique and appear in ``index_df``, which bounds the broadcast size.
    """
    reindexed_df = index_df.join(broadcast(df), list(keys), "left")
    return reindexed_df.fillna(0, subset=list(zero)) if zero else reindexed_df
