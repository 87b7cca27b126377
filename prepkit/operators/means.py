"""Comparing group means: confidence intervals, t-tests and analysis of variance.

All results derive from per-group counts, means and variances, which are partially aggregated before
the shuffle. Skewed group sizes therefore do not affect the work of any one task.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from prepkit.functions.columns import col, measure, quote_all, weight_sql
from prepkit.functions.pooling import pooled_mean, squared_deviations
from prepkit.operators.distributions import ALPHA, with_f_test
from prepkit.operators.missing import complete_cases, normalize_missing
from prepkit.operators.reshape import reindex_by_keys
from prepkit.workspace import local_table, materialize

_Z_95 = 1.96


def group_means(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return each group's ``size`` and a ``mean_<column>`` for each column."""
    means = [avg(measure(name)).alias(f"mean_{name}") for name in columns]
    return (
        complete_cases(df, by)
        .groupBy(*quote_all(by))
        .agg(count("*").alias("size"), *means)
    )


def _moment_aggregates(column: str, weight: str | None) -> list[Column]:
    """Build aggregates for ``n``, ``mean`` and the sum of squared deviations, ``squares``."""
    value = measure(column)
    row_weight = when(value.isNotNull(), expr(weight_sql(weight)))
    return [
        F.sum(row_weight).alias("n"),
        pooled_mean(row_weight, value).alias("mean"),
        squared_deviations(row_weight, value).alias("squares"),
    ]


def _group_and_overall_means(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and ``standard_error``, with the ``overall_mean``.

    Rows with a missing group key count towards the overall mean. ``df`` is read only once.
    """
    complete_df = complete_cases(df, [column])
    group_stats = materialize(
        complete_df.groupBy(*quote_all(by)).agg(*_moment_aggregates(column, weight))
    )
    overall_mean = group_stats.agg(pooled_mean(F.col("n"), F.col("mean"))).scalar()
    standard_error = expr("sqrt(try_divide(squares, n - 1) / n)")
    return complete_cases(group_stats, by).withColumns(
        {"standard_error": standard_error, "overall_mean": overall_mean}
    )


def mean_intervals(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return group means with normal 95% confidence intervals, and the overall mean."""
    mean = F.col("mean")
    margin = _Z_95 * F.col("standard_error")
    return _group_and_overall_means(df, column, by, weight).select(
        *quote_all(by),
        "n",
        mean.alias(f"mean_{column}"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
        "overall_mean",
    )


def t_test_against_overall(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    weight: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided one-sample t-test of each group's mean against the overall mean.

    ``verdict`` is ``higher``, ``lower`` or ``not_significant``, with no correction for multiple
    comparisons. A group with fewer than two distinct values has a null statistic and verdict.
    """
    t = F.col("t_statistic")
    group_stats = _group_and_overall_means(df, column, by, weight).withColumn(
        "t_statistic", expr("try_divide(mean - overall_mean, standard_error)")
    )
    verdict = (
        when(~F.col("reject_null"), "not_significant")
        .when(t > 0, "higher")
        .when(t < 0, "lower")
    )
    return with_f_test(group_stats, t * t, lit(1), F.col("n") - 1, alpha).select(
        *quote_all(by),
        "n",
        F.col("mean").alias(f"mean_{column}"),
        "overall_mean",
        t,
        "p_value",
        verdict.alias("verdict"),
    )


def one_way_anova(
    df: DataFrame,
    measures: Sequence[str],
    factors: Sequence[str],
    weight: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether each measure's mean differs between the levels of each factor, in one scan.

    Returns one row per ``factor`` and ``measure``, over the ``n`` rows that have both. The test is
    undefined, and its result null, with fewer than two groups or zero within-group variance.
    """
    summaries = [
        struct(lit(name).alias("measure"), *_moment_aggregates(name, weight))
        for name in measures
    ]
    factor = coalesce(*(when(col(name).isNotNull(), name) for name in factors))
    group_stats = (
        normalize_missing(df)
        .groupingSets([[col(name)] for name in factors], *map(col, factors))
        .agg(array(*summaries).alias("_summaries"))
        .select(factor.alias("factor"), inline("_summaries"))
        .where("factor IS NOT NULL AND n > 0")
    )
    n = F.col("n")
    mean = F.col("mean")
    num_groups = F.col("num_groups")
    totals_df = group_stats.groupBy("factor", "measure").agg(
        F.sum(n).alias("n"),
        count("*").alias("num_groups"),
        squared_deviations(n, mean).alias("between"),
        F.sum("squares").alias("within"),
    )
    f_statistic = try_divide(
        F.col("between") * (n - num_groups), F.col("within") * (num_groups - 1)
    )
    pairs = product(factors, measures)
    pairs_df = local_table(df.sparkSession, pairs, "factor string, measure string")
    anova_df = reindex_by_keys(
        totals_df, pairs_df, pairs_df.columns, zero=["n", "num_groups"]
    ).select(*pairs_df.columns, n, num_groups, f_statistic.alias("f_statistic"))
    return with_f_test(
        anova_df, F.col("f_statistic"), num_groups - 1, n - num_groups, alpha
    )
