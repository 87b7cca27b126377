"""P-values in Spark SQL, which has no built-in t, F or chi-square distribution.

The F distribution's upper tail is a regularised incomplete beta function ``I_x(a, b)``. It is
evaluated by the continued fraction of DiDonato and Morris (1992), with Stirling's series for the
leading factor. Both stay accurate when the degrees of freedom run into the trillions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide, when

from prepkit.functions.columns import quote_all

ALPHA = 0.05
_MIN_P_VALUE = 1e-300
# Stirling's series is inaccurate below this, so smaller arguments are shifted up using the gamma
# function's recurrence relation.
_STIRLING_SERIES_THRESHOLD = 15
# With this many denominator degrees of freedom, F equals a scaled chi-square to machine precision.
_INFINITE_DOF = 1e30


def _stirling_series_sql(z: str) -> str:
    square = f"({z} * {z})"
    return f"(1D/12 - (1D/360 - (1D/1260 - 1D/1680 / {square}) / {square}) / {square}) / {z}"


def _stirling_error_sql(z: str) -> str:
    """Build SQL for ``ln Gamma(z)`` minus its Stirling approximation, for any positive ``z``."""
    shifted_z = f"({z} + {_STIRLING_SERIES_THRESHOLD})"
    rising_factorial = " * ".join(
        f"({z} + {step})" for step in range(_STIRLING_SERIES_THRESHOLD)
    )
    recurrence_sql = (
        f"{_stirling_series_sql(shifted_z)} + ({shifted_z} - 0.5D) * ln({shifted_z}) - ({z} - 0.5D) * ln({z})"
        f" - {_STIRLING_SERIES_THRESHOLD} - ln({rising_factorial})"
    )
    return f"if({z} < {_STIRLING_SERIES_THRESHOLD}, {recurrence_sql}, {_stirling_series_sql(z)})"


# The continued fraction converges below the distribution's mean; above it, use the other tail.
# ``_gap`` is ``a - (a + b) * x``, the distance from that mean, rearranged to avoid precision loss.
_BETA_PARAMS_SQL = {
    "_a": "if(_f >= 1, _d2, _d1) / 2",
    "_b": "if(_f >= 1, _d1, _d2) / 2",
    "_x": "if(_f >= 1, _d2, _d1 * _f) / (_d2 + _d1 * _f)",
    "_gap": "_d1 * _d2 / 2 * (abs(_f - 1) / (_d2 + _d1 * _f))",
}
_LEADING_FACTOR_SQL = f"""
    sqrt(_a * _b / (_a + _b) / (2 * pi())) * exp(
        _a * if(_gap < _a / 2, log1p(-_gap / _a), ln(_x * (_a + _b) / _a))
        + _b * log1p(_gap / _b)
        + aggregate(
            array(_a + _b, -_a, -_b), 0D,
            (total, z) -> total + sign(z) * {_stirling_error_sql("abs(z)")}))"""
_CONTINUED_FRACTION_SQL = """
    _a * (_gap + 1) / (_a + 1) + aggregate(
        sequence(200 + int(4 * sqrt(least(_a, _b))), 1, -1), 0D,
        (rest, m) ->
            (_a + m - 1) * (_a + _b + m - 1) * m * (_b - m) * pow(_x / (_a + 2 * m - 1), 2)
            / (rest + m + m * (_b - m) * _x / (_a + 2 * m - 1)
                + (_a + m) * (_gap + 1 + m * (2 - _x)) / (_a + 2 * m + 1)))"""
_P_VALUE_SQL = f"""
    CASE WHEN _f = 0 THEN 1D
         WHEN _f = double('inf') THEN 0D
         WHEN _f < 1 THEN 1 - _tail
         WHEN _tail < {_MIN_P_VALUE}D THEN 0D
         ELSE _tail END"""


def with_f_test(
    df: DataFrame,
    f_stat: Column,
    numerator_dof: Column,
    denominator_dof: Column,
    alpha: float = ALPHA,
) -> DataFrame:
    """Add the upper-tail ``p_value`` of an F statistic and ``reject_null`` (``p_value <= alpha``).

    Both are null if the statistic is null or either degrees-of-freedom value is below 1.
    For a two-sided t-test, pass ``t * t`` as ``f_stat`` with one numerator degree of freedom.
    """
    is_defined = f_stat.isNotNull() & (numerator_dof >= 1) & (denominator_dof >= 1)
    inputs = {"_f": f_stat, "_d1": numerator_dof, "_d2": denominator_dof}
    return (
        df.withColumns(
            {name: when(is_defined, c.cast("double")) for name, c in inputs.items()}
        )
        .withColumns({name: expr(sql) for name, sql in _BETA_PARAMS_SQL.items()})
        .withColumn(
            "_tail", expr(f"({_LEADING_FACTOR_SQL}) / ({_CONTINUED_FRACTION_SQL})")
        )
        .selectExpr(*quote_all(df.columns), f"{_P_VALUE_SQL} AS p_value")
        .withColumn("reject_null", col("p_value") <= alpha)
    )


def with_chi_square_test(
    df: DataFrame, statistic: Column, dof: Column, alpha: float = ALPHA
) -> DataFrame:
    """Apply :func:`with_f_test` to a chi-square ``statistic`` with ``dof`` degrees of freedom."""
    return with_f_test(df, try_divide(statistic, dof), dof, lit(_INFINITE_DOF), alpha)
