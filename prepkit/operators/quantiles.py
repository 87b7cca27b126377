"""Exact quantiles at any scale, without a global sort or collecting a group into one task.

Spark's ``percentile`` holds all distinct values of a group in one task. Here the first scan builds
a histogram, whose cumulative counts identify the buckets that contain the target ranks. Each later
scan splits only those buckets, until each holds a single distinct value. This takes two or three
scans for millions of rows and about four for a trillion; only counts are shuffled. With a
``rank_error``, refinement stops once each bucket holds at most that fraction of its group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, var_pop

from prepkit.functions.cells import bucket_aggregates, linear_bucket_sql, log_bucket
from prepkit.functions.columns import (
    double_sql,
    measure_sql,
    array_lookup,
    quote,
    quote_all,
    weight_sql,
)
from prepkit.operators.joins import GroupFacts
from prepkit.operators.missing import complete_cases
from prepkit.operators.reshape import unpivot_numeric_columns

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}

# Buckets with at most this many rows are split by distinct value, larger ones into subranges.
LISTABLE_ROWS = 200_000
RANGES_PER_CELL = 16_384
# A table's columns share one bucket budget. Groups can be numerous, so their buckets start coarse.
_TABLE_RESOLUTION = 8_192
_GROUP_RESOLUTION = 64
_ROW_COUNT_SQL = "sum(_weight)"


def group_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.0,
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` and one column per ``probabilities`` entry for each non-empty group.

    The quantile ``p`` is the value at position ``p * (n - 1)`` of the sorted values, linearly
    interpolated. With a ``rank_error`` it is an observed value from the group instead, at most
    ``rank_error * n + 1`` positions away from ``p * n``, regardless of row order.
    """
    group_aliases = [f"_group_{index}" for index in range(len(by))]
    values_df = (
        complete_cases(df, [*by, column])
        .selectExpr(*quote_all(by), measure_sql(column), weight_sql(weight))
        .toDF(*group_aliases, "value", "_weight")
    )
    histogram_df = values_df.groupBy(*group_aliases, log_bucket(_GROUP_RESOLUTION)).agg(
        *bucket_aggregates(_ROW_COUNT_SQL)
    )
    quantiles_df = _RankSearch(group_aliases, probabilities, rank_error).run(
        histogram_df, lambda _: values_df
    )
    return quantiles_df.toDF(*by, "n", *probabilities)


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.0,
    weight: str | None = None,
) -> DataFrame:
    """Compute quantiles for multiple columns in shared scans; see :func:`group_quantiles`.

    The result is keyed by each column's ``position`` in ``columns``.
    """
    stacked = _StackedColumns(df, columns, weight)
    search = _RankSearch(["position"], probabilities, rank_error)
    return search.run(stacked.histogram(), stacked.values_of)


def column_quartiles_and_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend :func:`column_quantiles` with ``mean``, ``std``, min and max, with no extra scan."""
    stacked = _StackedColumns(df, columns)
    window_sql = "OVER (PARTITION BY position)"
    sum_squares_sql = f"sum(rows * (variance + pow(centre - mean, 2))) {window_sql}"
    histogram_df = (
        stacked.histogram(
            avg("value").alias("centre"), var_pop("value").alias("variance")
        )
        .selectExpr(
            "*", f"sum(rows * centre) {window_sql} / sum(rows) {window_sql} AS mean"
        )
        .selectExpr(
            "*",
            f"sqrt(try_divide({sum_squares_sql}, sum(rows) {window_sql} - 1)) AS std",
            f"min(low) {window_sql} AS min_value",
            f"max(high) {window_sql} AS max_value",
        )
    )
    search = _RankSearch(["position"], QUARTILES, rank_error=0.0)
    return search.run(
        histogram_df, stacked.values_of, keep=["mean", "std", "min_value", "max_value"]
    )


def fit_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> dict[str, tuple[float | None, ...]]:
    """Collect each column's exact quantiles to the driver; they are ``None`` for empty columns."""
    quantile_rows = (
        column_quantiles(df, columns, probabilities, weight=weight).drop("n").collect()
    )
    defaults = dict.fromkeys(columns, (None,) * len(probabilities))
    return defaults | {
        columns[position]: tuple(values) for position, *values in quantile_rows
    }


@dataclass(frozen=True)
class _StackedColumns:
    """Long-format view of several numeric columns, with one group per column position."""

    df: DataFrame
    columns: Sequence[str]
    weight: str | None = None

    def histogram(self, *extra_aggs: Column) -> DataFrame:
        """Build the initial histogram, computing any ``extra_aggs`` per bucket."""
        resolution = max(
            _TABLE_RESOLUTION // max(len(self.columns), 1), _GROUP_RESOLUTION
        )
        grouped = self._values(self.columns).groupBy("position", log_bucket(resolution))
        return grouped.agg(*bucket_aggregates(_ROW_COUNT_SQL), *extra_aggs)

    def values_of(self, buckets_df: DataFrame) -> DataFrame:
        """Return the values of the columns in ``buckets_df``, pruning all others from the scan."""
        positions = sorted(
            {row["position"] for row in buckets_df.select("position").collect()}
        )
        values_df = self._values([self.columns[position] for position in positions])
        return values_df.withColumn(
            "position", array_lookup(positions, "position", "int")
        )

    def _values(self, columns: Sequence[str]) -> DataFrame:
        weighted_df = self.df.withColumn("_weight", expr(weight_sql(self.weight)))
        return unpivot_numeric_columns(weighted_df, columns, keep=["_weight"]).where(
            "value IS NOT NULL"
        )


class _RankSearch:
    """Iteratively refines the histogram buckets that contain each group's target ranks.

    A bucket has its group's size ``n``, its count ``rows``, its bounds ``low`` and ``high``, and
    the zero-based rank ``start`` of ``low``. At most two are tracked per group and quantile.
    """

    def __init__(
        self, by: list[str], probabilities: Mapping[str, float], rank_error: float
    ):
        if not by or not all(0 <= p <= 1 for p in probabilities.values()):
            raise ValueError(
                "quantiles need a group column, and probabilities between 0 and 1"
            )
        self.by = by
        self.is_open = f"low < high AND rows > n * {double_sql(rank_error)}"
        rounding_fn = "floor" if rank_error else ""
        self.ranks = {
            name: f"{rounding_fn}((n - 1) * {double_sql(p)})"
            for name, p in probabilities.items()
        }

    def run(
        self,
        histogram_df: DataFrame,
        get_values: Callable[[DataFrame], DataFrame],
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the quantiles, plus the per-group ``histogram_df`` columns listed in ``keep``.

        ``get_values(buckets_df)`` must return the values the histogram was built from, at least
        for the groups in ``buckets_df``.
        """
        group_size_sql = f"sum(rows) OVER (PARTITION BY {', '.join(self.by)}) AS n"
        target_buckets_df = self._wanted(
            histogram_df.selectExpr("*", group_size_sql, "0L AS start"), self.by, keep
        )
        initial = current = GroupFacts.compute(target_buckets_df, self.by)
        buckets_df = current.table
        while not (unresolved := current.where(self.is_open)).table.isEmpty():
            refined_df = self._split(unresolved.attach_to(get_values(unresolved.table)))
            buckets_df = refined_df.unionByName(
                current.table.where(f"NOT ({self.is_open})").drop(*keep)
            )
            if unresolved.table.where(f"rows > {LISTABLE_ROWS}").isEmpty():
                break
            current = GroupFacts.compute(buckets_df, self.by)
            buckets_df = current.table
        if keep:
            buckets_df = buckets_df.unionByName(initial.table, allowMissingColumns=True)
        return self._interpolate(buckets_df, keep)

    def _split(self, values_with_buckets_df: DataFrame) -> DataFrame:
        subrange_sql = linear_bucket_sql("low", "high", RANGES_PER_CELL)
        sub_bucket = expr(f"if(rows <= {LISTABLE_ROWS}, value, {subrange_sql})")
        sub_buckets_df = (
            values_with_buckets_df.where("value >= low AND value <= high")
            .groupBy(*self.by, "n", "start", sub_bucket)
            .agg(*bucket_aggregates(_ROW_COUNT_SQL))
        )
        return self._wanted(sub_buckets_df, [*self.by, "start"])

    def _wanted(
        self, buckets_df: DataFrame, parent_keys: list[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Rank buckets from their parent's ``start`` and keep those that contain a target rank."""
        running_total_sql = (
            f"sum(rows) OVER (PARTITION BY {', '.join(parent_keys)} ORDER BY low)"
        )
        start_sql = f"start + {running_total_sql} - rows AS start"
        rank_predicates = [
            f"({rank} > start - 1 AND {rank} < start + rows)"
            for rank in self.ranks.values()
        ]
        ranked_df = buckets_df.selectExpr(
            *self.by, "n", start_sql, "rows", "low", "high", *keep
        )
        return ranked_df.where(" OR ".join(rank_predicates))

    def _interpolate(self, buckets_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        quantile_aggs = []
        for name, rank in self.ranks.items():
            lower_sql = f"max(low) FILTER (WHERE start <= floor({rank}))"
            upper_sql = f"max(low) FILTER (WHERE start <= ceil({rank}))"
            interpolated_sql = (
                f"{lower_sql} + ({upper_sql} - {lower_sql}) * ({rank} - floor({rank}))"
            )
            quantile_aggs.append(expr(f"{interpolated_sql} AS {quote(name)}"))
        passthrough_aggs = [F.max(name).alias(name) for name in keep]
        return buckets_df.groupBy(*self.by, "n").agg(*quantile_aggs, *passthrough_aggs)
