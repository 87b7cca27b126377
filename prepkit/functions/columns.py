"""Helpers for naming, selecting and validating columns.

Operators take unquoted column names, which may contain dots, slashes or spaces, and quote them
here. Expressions repeated for every column of a wide table are built as SQL strings, because each
``Column`` method call is a round trip to the JVM and hundreds of them add noticeable latency.
"""

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, from_json, get, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType


class MissingColumnError(ValueError):
    """Raised when a step's input is missing a required column."""


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a SQL identifier."""
    return [quote(name) for name in names]


def col(name: str) -> Column:
    """Return the top-level column called ``name``."""
    return F.col(quote(name))


def measure_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def measure(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return expr(measure_sql(name))


def weight_sql(name: str | None) -> str:
    """Return SQL for a row's frequency weight: the named column, or 1 if none is given."""
    return f"bigint({quote(name)})" if name else "1L"


def double_sql(number: float | None) -> str:
    """Return SQL for a double literal at full precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal from ``values`` without a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_lookup(
    values: Iterable, index: Column | str, element_type: str = "string"
) -> Column:
    """Return ``values[index]``, using a zero-based index."""
    return get(constant_array(values, element_type), index)


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer does not inline it into downstream filters.

    Inlined copies of a large expression can exceed the JVM's compilation limits. Constraint
    propagation also tracks a multi-column filter once per subset of its columns aliased later.
    """
    return explode(array(value))


def columns_of_type(
    df: DataFrame,
    dtype: type[DataType] | tuple[type[DataType], ...],
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns of type ``dtype``, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtype) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return columns_of_type(df, NumericType, exclude)


def float_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN."""
    return columns_of_type(df, (DoubleType, FloatType), exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, which operators treat as categorical."""
    return columns_of_type(df, StringType, exclude)


def columns_except(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return all column names except those in ``exclude``, such as a table's keys."""
    return [name for name in df.columns if name not in exclude]


def columns_ending_with(df: DataFrame, suffix: str) -> list[str]:
    """Return the column names that end with ``suffix``."""
    return [name for name in df.columns if name.endswith(suffix)]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def require_columns(df: DataFrame, names: Iterable[str], step: str) -> None:
    """Raise :class:`MissingColumnError` naming ``step`` and any ``names`` missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{step} needs columns that its input lacks: {', '.join(missing)}"
        )
