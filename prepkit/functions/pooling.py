"""Aggregates that combine per-group counts, means and variances into overall statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)


def pooled_mean(n: Column, mean: Column) -> Column:
    """Return the overall mean, given each group's count and mean."""
    return try_divide(F.sum(n * mean), F.sum(n))


def between_group_cross_products(n: Column, mean_x: Column, mean_y: Column) -> Column:
    """Sum ``n * (mean_x - pooled x) * (mean_y - pooled y)`` over groups in a single aggregation.

    The weighted deviations of x sum to zero, so y can be centred on any constant. Centring it on
    the unweighted mean of the groups reduces the sum to two built-in covariances, which, unlike a
    raw sum of squares, are numerically stable for values far from zero.
    """
    weighted = covar_pop(n * mean_x, mean_y) - pooled_mean(n, mean_x) * covar_pop(
        n, mean_y
    )
    return count(mean_y) * weighted


def squared_deviations(n: Column, value: Column) -> Column:
    """Return the sum of squared deviations weighted by ``n``; exactly 0 for constant values."""
    sum_squares = greatest(between_group_cross_products(n, value, value), lit(0.0))
    return when(F.min(value) < F.max(value), sum_squares).otherwise(0.0)


def pooled_std(n: Column, mean: Column, std: Column) -> Column:
    """Return the overall sample standard deviation, given each group's count, mean and ``std``.

    The result is null for fewer than two rows.
    """
    ss_within = F.sum(coalesce(std * std * (n - 1), lit(0.0)))
    return when(
        F.sum(n) > 1, sqrt((ss_within + squared_deviations(n, mean)) / (F.sum(n) - 1))
    )


def moment_matched_points(value: Column) -> Column:
    """Return one or two ``(value, weight)`` points matching a group's count, mean and variance.

    Any statistic based on means, variances and covariances is the same on these points as on the
    original rows. Within a group, ``value`` must be either always null or never null.
    """

    def make_point(point_value: Column, weight: Column) -> Column:
        return struct(point_value.alias("value"), weight.cast("bigint").alias("weight"))

    n = count("*")
    mean = avg(value)
    std = stddev_pop(value)
    scale = sqrt(n - 1)
    pair = array(
        make_point(mean - std / scale, n - 1), make_point(mean + std * scale, lit(1))
    )
    return when(F.min(value) < F.max(value), pair).otherwise(
        array(make_point(F.min(value), n))
    )
