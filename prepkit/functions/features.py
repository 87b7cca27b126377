"""Row-level predicates and derived features. Nulls propagate unless stated otherwise."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, when

# At least one decimal place, plus enough optional digits to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date, timestamp or ISO string falls in ``year``.

    Uses a range predicate so that scans can prune on it.
    """
    return (date_col >= date(year, 1, 1)) & (date_col < date(year + 1, 1, 1))


def any_positive(*values: Column) -> Column:
    """Return a predicate that is true when at least one of ``values`` is greater than zero."""
    return reduce(or_, (value > 0 for value in values))


def years_since(year: int, start_year: Column) -> Column:
    """Return the years from ``start_year`` to a fixed ``year``, independent of the current date."""
    return year - start_year


def collapse_categories(
    value: Column, keep: Sequence[str], other: str = "Other"
) -> Column:
    """Replace any value not listed in ``keep``, including null, with ``other``."""
    return when(value.isin(*keep), value).otherwise(other)


def map_codes(code: Column, mapping: Mapping[object, str]) -> Column:
    """Map a code to its name, or to null if unmapped. Use a lookup table for large mappings."""
    return coalesce(*(when(code == key, name) for key, name in mapping.items()))


def interval_label(
    value: Column, edges: Sequence[float | None], labels: Sequence[str] | None = None
) -> Column:
    """Return the label of the first right-closed interval of ``edges`` that contains ``value``.

    Values outside all intervals map to null. Labels default to the form ``(0, 25]``.
    """
    labels = labels or [f"({low}, {high}]" for low, high in pairwise(edges)]
    result = when(value <= edges[0], lit(None).cast("string"))
    for edge, label in zip(edges[1:], labels, strict=True):
        result = result.when(value <= edge, label)
    return result


def sign_label(value: Column) -> Column:
    """Return ``positive`` for values of zero or more and ``negative`` for values below zero."""
    return when(value >= 0, "positive").when(value < 0, "negative")


def format_plain_decimal(value: Column) -> Column:
    """Format a number with at least one decimal place and no exponent, such as ``1950.0``."""
    return call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT))
