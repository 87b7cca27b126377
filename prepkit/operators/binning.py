"""Equal-width binning for frequency tables, histograms and pair plots."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit

from prepkit.functions.columns import (
    double_sql,
    measure,
    measure_sql,
    array_lookup,
    quote,
    quote_all,
)
from prepkit.functions.features import interval_label
from prepkit.operators.missing import complete_cases
from prepkit.operators.quantiles import OUTER_QUARTILES, fit_quantiles
from prepkit.operators.reshape import unpivot_numeric_columns, reindex_by_keys
from prepkit.workspace import local_table

Range = tuple[float, float]

# Pre-aggregate rows by bin combination if there are at most this many combinations.
_MAX_JOINT_CELLS = 100_000
_BIN_SCHEMA = (
    "position int, bin int, column_name string, lower_edge double, upper_edge double"
)
_PAIR_SCHEMA = "column_x string, column_y string, bin_x int, bin_y int, num_rows bigint"


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Compute each column's min and max in one scan, omitting columns with no values."""
    min_max_sql = ", ".join(
        f"array(min({m}), max({m}))" for m in map(measure_sql, columns)
    )
    (bounds,) = df.agg(expr(f"array({min_max_sql}) AS extremes")).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, bounds)
        if low is not None
    }


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width bins, numbered from 1, spanning the range of each column.

    Right-closed bins suit frequency tables: the lowest edge is extended by 0.1% of the range to
    include the minimum, and a constant column is padded by 0.1% on each side. Left-closed bins suit
    histograms: the last bin includes the maximum, and a constant is padded by 0.5 on each side.
    """

    ranges: Mapping[str, Range]
    count: int
    closed: Literal["left", "right"]

    def edges(self, column: str) -> list[float]:
        """Return the ``count + 1`` bin edges for a column."""
        low, high = self.ranges[column]
        first_edge = low - 0.001 * (high - low) if self.closed == "right" else low
        if low == high:
            margin = 0.5 if self.closed == "left" else 0.001 * (abs(low) or 1.0)
            first_edge, low, high = low - margin, low - margin, high + margin
        step = (high - low) / self.count
        return [first_edge, *(low + i * step for i in range(1, self.count)), high]

    def counts(self, df: DataFrame) -> DataFrame:
        """Return the edges and ``num_rows`` for each column and ``bin``, including empty bins."""
        columns = list(self.ranges)
        grid = array_lookup(
            [self._grid(name) for name in columns], "position", "array<double>"
        )
        # These are never null; marking them non-nullable halves the cost of each comparison.
        operands = {"value": "value", "low": grid[0], "step": grid[1]}
        counts_df = (
            unpivot_numeric_columns(df, columns)
            .where("value IS NOT NULL")
            .withColumns({name: coalesce(x, lit(0.0)) for name, x in operands.items()})
            .groupBy(
                "position", expr(f"{self._bin_sql('value', 'low', 'step')} AS bin")
            )
            .agg(F.count("*").alias("num_rows"))
        )
        bins = [
            (position, bin_number, name, *edges)
            for position, name in enumerate(columns)
            for bin_number, edges in enumerate(pairwise(self.edges(name)), 1)
        ]
        all_bins_df = local_table(df.sparkSession, bins, _BIN_SCHEMA)
        return reindex_by_keys(
            counts_df, all_bins_df, ["position", "bin"], zero=["num_rows"]
        ).select("column_name", "bin", "lower_edge", "upper_edge", "num_rows")

    def pair_counts(self, df: DataFrame) -> DataFrame:
        """Count rows with both values, per column pair and non-empty ``(bin_x, bin_y)`` cell."""
        columns = sorted(self.ranges)
        if not columns:
            return local_table(df.sparkSession, [], _PAIR_SCHEMA)
        bin_exprs = [
            f"{self._bin_sql(measure_sql(name), *map(double_sql, self._grid(name)))} AS bin_{i}"
            for i, name in enumerate(columns)
        ]
        binned_df = df.selectExpr(*bin_exprs, "1L AS rows")
        if (self.count + 1) ** len(columns) <= _MAX_JOINT_CELLS:
            binned_df = binned_df.groupBy(*binned_df.columns[:-1]).agg(
                F.sum("rows").alias("rows")
            )
        pairs = combinations_with_replacement(range(len(columns)), 2)
        cells_sql = ", ".join(
            f"struct({x} AS x, {y} AS y, bin_{x} AS bin_x, bin_{y} AS bin_y)"
            for x, y in pairs
        )
        return (
            binned_df.selectExpr("rows", f"inline(array({cells_sql}))")
            .where("bin_x IS NOT NULL AND bin_y IS NOT NULL")
            .groupBy("x", "y", "bin_x", "bin_y")
            .agg(F.sum("rows").alias("num_rows"))
            .withColumns(
                {"x": array_lookup(columns, "x"), "y": array_lookup(columns, "y")}
            )
            .withColumnsRenamed({"x": "column_x", "y": "column_y"})
        )

    def _grid(self, column: str) -> tuple[float, float]:
        low, high = self.ranges[column]
        return low, (high - low) / self.count

    def _bin_sql(self, value: str, low: str, step: str) -> str:
        operator, middle_bin = "<", self.count // 2 + 1
        if self.closed == "right":
            operator, middle_bin = "<=", (self.count + 1) // 2
        search_sql = _first_bin_sql(value, low, step, self.count, operator)
        return f"CASE WHEN {value} IS NULL THEN NULL WHEN {step} = 0 THEN {middle_bin} ELSE {search_sql} END"


def _first_bin_sql(
    value: str, low: str, step: str, count: int, operator: str = "<"
) -> str:
    """Build SQL for the first bin where ``value <operator> upper_edge``, or else the last bin.

    Uses binary search, since dividing by the step can put a value on an edge in the wrong bin.
    """

    def build_search_sql(first: int, last: int) -> str:
        if first == last:
            return str(first)
        middle = (first + last) // 2
        is_below = f"{value} {operator} {low} + {middle}D * {step}"
        return f"if({is_below}, {build_search_sql(first, middle)}, {build_search_sql(middle + 1, last)})"

    return build_search_sql(1, count)


def binned_counts(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute a frequency table for each numeric column, using right-closed bins."""
    return EqualWidthBins(fit_ranges(df, columns), bins, "right").counts(df)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 5) -> DataFrame:
    """Compute a histogram for each numeric column, using left-closed bins."""
    return EqualWidthBins(fit_ranges(df, columns), bins, "left").counts(df)


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 5) -> DataFrame:
    """Compute a 2D histogram per column pair; pairing a column with itself gives its 1D one."""
    return EqualWidthBins(fit_ranges(df, columns), bins, "left").pair_counts(df)


def bin_scatter_points(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), bins: int = 100
) -> DataFrame:
    """Aggregate rows that have both values into one scatter plot point per group and grid cell.

    Returns ``bin_x`` and ``bin_y`` (1 to ``bins``) with each cell's ``num_rows``, ``mean_x`` and
    ``mean_y``. A constant axis uses only its last bin, and null keys form their own group.
    """
    points_df = complete_cases(df, [x, y])
    ranges = fit_ranges(points_df, [x, y])
    bin_cols = []
    for name, alias in ((x, "bin_x"), (y, "bin_y")):
        low, high = ranges.get(name, (0.0, 0.0))
        grid = double_sql(low), double_sql((high - low) / bins)
        bin_cols.append(expr(_first_bin_sql(quote(name), *grid, bins)).alias(alias))
    return points_df.groupBy(*quote_all(by), *bin_cols).agg(
        F.count("*").alias("num_rows"),
        avg(measure(x)).alias("mean_x"),
        avg(measure(y)).alias("mean_y"),
    )


def quartile_label(
    column: str, quartiles: Sequence[float | None], labels: Sequence[str]
) -> Column:
    """Map a positive value to one of three ``labels``: up to Q1, up to Q3, or above Q3."""
    return interval_label(measure(column), [0.0, *quartiles, math.inf], labels)


def quartile_class(
    df: DataFrame, column: str, labels: Sequence[str], weight: str | None = None
) -> Column:
    """Apply :func:`quartile_label` using quartiles computed from ``df``."""
    quartiles = fit_quantiles(df, [column], OUTER_QUARTILES, weight)[column]
    return quartile_label(column, quartiles, labels)
