"""Pearson correlation, significance tests and linear trend lines for numeric columns.

Missing values are handled by pairwise deletion. Moments are always centred, so adding a large
constant to a column does not change its results.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, signum, when

from prepkit.functions import kernels
from prepkit.functions.columns import measure, measure_sql, quote, quote_all, weight_sql
from prepkit.functions.pooling import (
    between_group_cross_products,
    pooled_mean,
    squared_deviations,
)
from prepkit.operators.distributions import ALPHA, with_f_test
from prepkit.operators.missing import complete_cases
from prepkit.operators.reshape import (
    reindex_by_columns,
    unpivot_numeric_columns,
    reindex_by_keys,
)
from prepkit.workspace import local_table

# Treat a correlation this close to 1 or -1 as perfect, to allow for rounding error.
_PERFECT_FIT_TOLERANCE = 1e-12


def _paired_moments(
    df: DataFrame, x: str, y: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Compute per-group ``n``, means, and centred sums of squares and products (0 if constant)."""
    # The defaults are never used. They make the columns non-nullable so Spark skips null checks.
    pairs_df = complete_cases(df, [*by, x, y]).selectExpr(
        *quote_all(by),
        f"nvl(double({quote(x)}), 0D) AS _x",
        f"nvl(double({quote(y)}), 0D) AS _y",
        f"nvl({weight_sql(weight)}, 0L) AS _n",
    )
    n = col("_n")
    x_col = col("_x")
    y_col = col("_y")
    moments_df = pairs_df.groupBy(*quote_all(by)).agg(
        F.sum(n).alias("n"),
        pooled_mean(n, x_col).alias("mean_x"),
        pooled_mean(n, y_col).alias("mean_y"),
        squared_deviations(n, x_col).alias("sxx"),
        squared_deviations(n, y_col).alias("syy"),
        between_group_cross_products(n, x_col, y_col).alias("sxy"),
    )
    return moments_df.withColumn("sxy", expr("if(sxx > 0 AND syy > 0, sxy, 0D)"))


def _pearson_r() -> Column:
    r = expr("try_divide(sxy, sqrt(sxx) * sqrt(syy))")
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def pearson_test(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute each group's ``n``, Pearson's ``r``, two-sided ``p_value`` and ``reject_null``.

    The last three are null if the group has fewer than three rows or either column is constant.
    """
    n, r = col("n"), col("r")
    correlations_df = _paired_moments(df, x, y, by, weight).select(
        *quote_all(by), n, when(n >= 3, _pearson_r()).alias("r")
    )
    f_stat = when(1 - F.abs(r) <= _PERFECT_FIT_TOLERANCE, math.inf).otherwise(
        r * r * (n - 2) / ((1 - r) * (1 + r))
    )
    return with_f_test(correlations_df, f_stat, lit(1), n - 2, alpha)


def trend_lines(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, with ``r_squared`` and ``slope_se``.

    All estimates are null for fewer than three rows or a constant ``x``. ``r_squared`` is also
    null for a constant ``y``.
    """
    moments_df = _paired_moments(df, x, y, by, weight).withColumns(
        {"slope": expr("if(n >= 3, try_divide(sxy, sxx), NULL)"), "r": _pearson_r()}
    )
    residual_ss_sql = "greatest(syy - slope * sxy, 0D)"
    return moments_df.selectExpr(
        *quote_all(by),
        "n",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "if(slope IS NULL, NULL, r * r) AS r_squared",
        f"if(slope IS NULL, NULL, sqrt({residual_ss_sql} / sxx / (n - 2))) AS slope_se",
    )


def trend_by_feature(
    df: DataFrame, features: Sequence[str], target: str, weight: str | None = None
) -> DataFrame:
    """Fit :func:`trend_lines` of ``target`` against each ``feature`` in one scan."""
    shared_cols = {"_target": measure(target), "_weight": expr(weight_sql(weight))}
    points_df = unpivot_numeric_columns(
        df.withColumns(shared_cols), features, keep=list(shared_cols)
    )
    trends_df = trend_lines(points_df, "value", "_target", ["position"], "_weight")
    return reindex_by_columns(trends_df, features, zero=["n"]).selectExpr(
        "column_name AS feature", *trends_df.columns[1:]
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute Pearson's ``r`` for each ``(col_a, col_b)`` over the ``n`` rows with both values.

    ``r`` is null if there are fewer than two such rows or either column is constant in them. The
    cost per row is quadratic in the number of columns, so each task aggregates in NumPy and emits
    one row of moments per pair.
    """
    value_exprs = [f"{measure_sql(name)} AS c{i}" for i, name in enumerate(columns)]
    partials_df = df.selectExpr(
        *value_exprs, f"double({weight_sql(weight)}) AS weight"
    ).mapInArrow(
        partial(kernels.pairwise_moments, width=len(columns)),
        kernels.PAIRWISE_MOMENTS_SCHEMA,
    )
    n = col("n")
    mean_a = col("mean_a")
    mean_b = col("mean_b")
    both_vary = expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)")
    moments_df = partials_df.groupBy("a", "b").agg(
        F.sum(n).alias("n"),
        (F.sum("squares_a") + between_group_cross_products(n, mean_a, mean_a)).alias(
            "sxx"
        ),
        (F.sum("squares_b") + between_group_cross_products(n, mean_b, mean_b)).alias(
            "syy"
        ),
        when(
            both_vary,
            F.sum("products") + between_group_cross_products(n, mean_a, mean_b),
        ).alias("sxy"),
    )
    pairs_df = local_table(
        df.sparkSession,
        [(*a, *b) for a, b in product(enumerate(columns), repeat=2)],
        "a int, col_a string, b int, col_b string",
    )
    return reindex_by_keys(moments_df, pairs_df, ["a", "b"], zero=["n"]).select(
        "col_a", "col_b", "n", _pearson_r().alias("r")
    )
