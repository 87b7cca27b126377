"""Outlier detection by Tukey's rule: values below ``q1 - k * IQR`` or above ``q3 + k * IQR``.

Values exactly on a fence and missing values are never outliers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, isnull, when

from prepkit.functions.columns import (
    columns_ending_with,
    double_sql,
    measure,
    measure_sql,
    array_lookup,
    quote,
    quote_all,
    weight_sql,
)
from prepkit.operators.joins import GroupFacts
from prepkit.operators.missing import complete_cases
from prepkit.operators.profile import describe
from prepkit.operators.quantiles import (
    OUTER_QUARTILES,
    QUARTILES,
    fit_quantiles,
    group_quantiles,
)

TUKEY_K = 1.5
EXCESS_SUFFIX = "_upper_outliers"

Number = TypeVar("Number", float, Column)


def compute_fences(q1: Number, q3: Number, k: float) -> tuple[Number, Number]:
    """Return the lower and upper Tukey fences for the given quartiles."""
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


class Fence(NamedTuple):
    """The quartiles and fences of one column; all ``None`` if it has no values."""

    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None


@dataclass(frozen=True)
class Fences:
    """Fences for several columns. All are fitted on the same rows, so order does not matter."""

    by_column: Mapping[str, Fence]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], k: float = TUKEY_K) -> "Fences":
        """Compute fences from the exact quartiles of each column."""
        quartiles = fit_quantiles(df, columns, OUTER_QUARTILES)
        return cls(
            {
                name: (
                    Fence() if q1 is None else Fence(q1, q3, *compute_fences(q1, q3, k))
                )
                for name, (q1, q3) in quartiles.items()
            }
        )

    def is_outlier(self) -> Column:
        """Return whether each row lies outside the fences in any column; never null."""
        return expr(" OR ".join(map(self._outside_sql, self.by_column)) or "false")

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``is_outlier``, and the names of the offending columns as ``outlier_columns``."""
        outlier_names = [
            when(expr(self._outside_sql(name)), name) for name in self.by_column
        ]
        return df.withColumns(
            {
                "is_outlier": self.is_outlier(),
                "outlier_columns": concat_ws(",", *outlier_names),
            }
        )

    def remove(
        self, df: DataFrame, observation: Observation | None = None
    ) -> DataFrame:
        """Drop the rows that are outliers in any column.

        ``observation`` receives the :meth:`tally` metrics on the first action, with no extra scan.
        """
        observed_df = df.observe(observation, *self._tallies()) if observation else df
        return observed_df.where(~self.is_outlier())

    def tally(self, df: DataFrame) -> DataFrame:
        """Count all rows and outlier rows; return one row of ``num_rows`` and ``num_outliers``."""
        return df.agg(*self._tallies())

    def add_upper_excess(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_upper_outliers``: the distance above the upper fence, else 0 or null."""
        excess_exprs = []
        for name, fence in self.by_column.items():
            excess = f"{measure_sql(name)} - {double_sql(fence.upper_fence)}"
            excess_exprs.append(
                f"if({excess} <= 0, 0D, {excess}) AS {quote(name + EXCESS_SUFFIX)}"
            )
        return df.selectExpr("*", *excess_exprs)

    def report(self, df: DataFrame) -> DataFrame:
        """Return each column's quartiles, fences and the number of values beyond each fence."""
        counts_sql = ", ".join(
            f"named_struct('num_below', count_if({below}), 'num_above', count_if({above}))"
            for below, above in map(self._beyond_sql, self.by_column)
        )
        fence = array_lookup(list(self.by_column.values()), "position", "array<double>")
        return (
            df.agg(expr(f"array({counts_sql}) AS counts"))
            .selectExpr("posexplode(counts) AS (position, beyond)")
            .select(
                array_lookup(list(self.by_column), "position").alias("column_name"),
                *(fence[index].alias(name) for index, name in enumerate(Fence._fields)),
                "beyond.*",
            )
        )

    def _tallies(self) -> list[Column]:
        return [
            count("*").alias("num_rows"),
            count_if(self.is_outlier()).alias("num_outliers"),
        ]

    def _beyond_sql(self, column: str) -> tuple[str, str]:
        value = measure_sql(column)
        fence = self.by_column[column]
        return (
            f"{value} < {double_sql(fence.lower_fence)}",
            f"{value} > {double_sql(fence.upper_fence)}",
        )

    def _outside_sql(self, column: str) -> str:
        return f"coalesce({' OR '.join(self._beyond_sql(column))}, false)"


def describe_excesses(df: DataFrame) -> DataFrame:
    """Describe the positive values of each column that :meth:`Fences.add_upper_excess` added."""
    columns = columns_ending_with(df, EXCESS_SUFFIX)
    positive_exprs = [f"nullif({name}, 0D) AS {name}" for name in quote_all(columns)]
    return describe(df.selectExpr(*positive_exprs), columns)


def with_group_fences(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    k: float = TUKEY_K,
    rank_error: float = 0.0,
    quartiles: Mapping[str, float] = OUTER_QUARTILES,
    weight: str | None = None,
) -> DataFrame:
    """Join each row to its group's size ``n``, quartiles and fences.

    Rows with a missing value or group key are dropped. ``side`` is ``low`` or ``high`` for a value
    beyond a fence, else null.
    """
    lower, upper = compute_fences(col("q1"), col("q3"), k)
    fences_df = group_quantiles(
        df, column, by, quartiles, rank_error, weight
    ).withColumns({"lower_fence": lower, "upper_fence": upper})
    value = measure(column)
    side = when(value < col("lower_fence"), "low").when(
        value > col("upper_fence"), "high"
    )
    complete_df = complete_cases(df, [*by, column])
    return (
        GroupFacts.compute(fences_df, by)
        .attach_to(complete_df)
        .withColumn("side", side)
    )


def group_outliers(
    df: DataFrame, column: str, by: Sequence[str], k: float = TUKEY_K
) -> DataFrame:
    """Return the rows that are outliers within their group, with the fences and ``side``."""
    return (
        with_group_fences(df, column, by, k)
        .where("side IS NOT NULL")
        .drop("n", "q1", "q3")
    )


def group_fence_report(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    k: float = TUKEY_K,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return each group's ``n``, quartiles, fences and exact ``num_outliers`` for those fences."""
    return (
        with_group_fences(df, column, by, k, rank_error)
        .groupBy(*quote_all(by), "n", *Fence._fields)
        .agg(count("side").alias("num_outliers"))
    )


def box_stats(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    weight: str | None = None,
    k: float = TUKEY_K,
) -> DataFrame:
    """Return box plot statistics per group. Whiskers end at the most extreme non-outlier values."""
    inlier_value = when(isnull("side"), measure(column))
    return (
        with_group_fences(df, column, by, k, quartiles=QUARTILES, weight=weight)
        .groupBy(*quote_all(by), "n", *QUARTILES)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            expr(f"sum(if(side IS NULL, 0, {weight_sql(weight)})) AS num_beyond"),
        )
    )
