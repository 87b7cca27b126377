"""Tests of association between a categorical column and a numeric or categorical column.

Rows are pre-aggregated to counts and moments before the shuffle, so groups can be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    greatest,
    lit,
    nullif,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from prepkit.functions.columns import col, measure, quote_all
from prepkit.operators.distributions import ALPHA, with_chi_square_test, with_f_test
from prepkit.operators.missing import complete_cases


def welch_test(
    df: DataFrame,
    column: str,
    label: str,
    samples: tuple[str, str],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's two-sided t-test per group, comparing the two ``label`` values in ``samples``.

    Returns ``n_<sample>`` and ``mean_<sample>`` for each sample, the ``statistic`` (first minus
    second), its unrounded degrees of freedom ``df``, ``p_value`` and ``reject_null``. The last four
    are null if either sample has fewer than two values, or if both are constant.
    """
    values = [when(col(label) == sample, measure(column)) for sample in samples]
    counts = [count(x) for x in values]
    means = [avg(x) for x in values]
    variances = [when(F.min(x) < F.max(x), var_samp(x)).otherwise(0.0) for x in values]
    squared_std_errors = [
        when(n > 1, variance / n) for variance, n in zip(variances, counts)
    ]
    diff_variance = nullif(squared_std_errors[0] + squared_std_errors[1], lit(0.0))
    dof_terms = [
        try_divide((squared_se / diff_variance) ** 2, n - 1)
        for squared_se, n in zip(squared_std_errors, counts)
    ]
    grouped = complete_cases(df, by).groupBy(*quote_all(by))
    stats_df = grouped.agg(
        *(n.alias(f"n_{sample}") for n, sample in zip(counts, samples)),
        *(mean.alias(f"mean_{sample}") for mean, sample in zip(means, samples)),
        ((means[0] - means[1]) / sqrt(diff_variance)).alias("statistic"),
        (1 / (dof_terms[0] + dof_terms[1])).alias("df"),
    )
    dof = greatest("df", lit(1.0))
    return with_f_test(stats_df, F.col("statistic") ** 2, lit(1), dof, alpha)


def chi_square_test(
    df: DataFrame,
    first_column: str,
    second_column: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Pearson's chi-square test of independence per group, without Yates' correction.

    Returns ``n``, ``statistic``, ``df``, ``p_value`` and ``reject_null``, using the rows where both
    columns are present. The last four are null unless each column has at least two distinct values.
    """
    contingency_df = (
        complete_cases(df, [*by, first_column, second_column])
        .groupBy(
            *quote_all(by),
            col(first_column).alias("_row"),
            col(second_column).alias("_column"),
        )
        .agg(count("*").alias("_seen"))
    )
    marginal_totals = {
        name: F.sum("_seen").over(
            Window.partitionBy(*quote_all(by), *partition_columns)
        )
        for name, partition_columns in {
            "_in_row": ["_row"],
            "_in_column": ["_column"],
            "_all": [],
        }.items()
    }
    expected = "(double(_in_row) * _in_column / _all)"
    nonempty_cells_term = f"sum(pow(_seen - {expected}, 2) / {expected})"
    # Each empty cell contributes its expected count. Their total uses exact decimal arithmetic.
    grand_total = "CAST(max(_all) AS decimal(19))"
    row_total = "CAST(_in_row AS decimal(19))"
    empty_cells_term = (
        f"double({grand_total} * max(_all) - sum({row_total} * _in_column)) / max(_all)"
    )
    dof = "nullif(double(count(DISTINCT _row) - 1) * (count(DISTINCT _column) - 1), 0D)"
    grouped = contingency_df.withColumns(marginal_totals).groupBy(*quote_all(by))
    stats_df = grouped.agg(
        expr("nvl(sum(_seen), 0) AS n"),
        expr(
            f"if({dof} > 0, {nonempty_cells_term} + {empty_cells_term}, NULL) AS statistic"
        ),
        expr(f"if(count(*) > 0, {dof}, NULL) AS df"),
    )
    return with_chi_square_test(stats_df, F.col("statistic"), F.col("df"), alpha)
