"""Group-wise median imputation for numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, concat_ws, expr, posexplode, when

from prepkit.functions.columns import (
    col,
    double_sql,
    unique_column_name,
    measure,
    quote_all,
)
from prepkit.operators.joins import GroupFacts
from prepkit.operators.quantiles import fit_quantiles, group_quantiles
from prepkit.workspace import side_by_side

_MEDIAN = {"median": 0.5}


@dataclass(frozen=True)
class MedianImputer:
    """Imputer using exact group medians from ``levels``, falling back to ``overall`` medians."""

    levels: Sequence[GroupFacts]
    overall: Mapping[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "MedianImputer":
        """Compute medians of non-missing values. ``by`` lists the grouping levels, finest first.

        All columns share each level's scans, and only counts are shuffled, so groups can be any
        size. Rows with a missing key do not form a group.
        """
        levels = side_by_side(df.sparkSession, partial(_group_medians, df, columns), by)
        overall = fit_quantiles(df, columns, _MEDIAN)
        return cls(levels, {name: median for name, (median,) in overall.items()})

    def transform(self, df: DataFrame, list_as: str | None = None) -> DataFrame:
        """Fill each missing value with the first available median, or leave it null if none exists.

        ``list_as`` names an extra column with a comma-separated list of each row's imputed columns.
        """
        joined_df, median_cols = df, []
        for level in self.levels:
            median_cols.append(unique_column_name(joined_df, "medians"))
            joined_df = level.renamed(median_cols[-1]).attach_to(joined_df, "left")
        imputed_cols, imputed_names = {}, []
        for position, (name, overall_median) in enumerate(self.overall.items()):
            level_medians = [col(median_col)[position] for median_col in median_cols]
            median = coalesce(*level_medians, expr(double_sql(overall_median)))
            imputed_cols[name] = coalesce(measure(name), median)
            imputed_names.append(
                when(measure(name).isNull() & median.isNotNull(), name)
            )
        audit_cols = {list_as: concat_ws(",", *imputed_names)} if list_as else {}
        return joined_df.withColumns(imputed_cols | audit_cols).select(
            *quote_all([*df.columns, *audit_cols])
        )


def _group_medians(df: DataFrame, columns: Sequence[str], key: str) -> GroupFacts:
    """Compute an array of column medians for each value of ``key``."""
    values_df = df.select(col(key), posexplode(array(*map(measure, columns))))
    values_df = values_df.toDF("key", "position", "value")
    medians_df = group_quantiles(values_df, "value", ["key", "position"], _MEDIAN)
    pivot_exprs = [
        f"max(median) FILTER (WHERE position = {n})" for n in range(len(columns))
    ]
    pivoted_df = medians_df.groupBy("key").agg(expr(f"array({', '.join(pivot_exprs)})"))
    return GroupFacts.compute(
        pivoted_df.toDF(key, unique_column_name(df, "medians")), [key]
    )
