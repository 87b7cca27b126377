"""Order-preserving bucketing of a ``value`` column, so that a ``groupBy`` can replace a sort.

Each bucket is an interval of values, so the row count, minimum and maximum per bucket form a
histogram that gives the rank of each bucket's values. The histogram's size depends on the value
range rather than the row count, and duplicate values are aggregated before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def log_bucket(resolution: int) -> Column:
    """Return a log-scale bucket of relative width ``1 / resolution``, without scanning the data.

    Zero maps to its own bucket, null. Values spanning six orders of magnitude occupy at most
    ``14 * resolution`` buckets per sign, and all doubles fewer than ``1,500 * resolution``.
    """
    # The log of a double always exceeds -750, so the bucket has the same sign as the value.
    return expr(f"floor(sign(value) * (ln(abs(value)) + 750) * {resolution}) AS cell")


def linear_bucket_sql(low: str, high: str, num_buckets: int) -> str:
    """Return SQL for the index among ``num_buckets`` equal-width buckets of ``[low, high)``."""
    return f"floor((value - {low}) / ({high} - {low}) * {num_buckets})"


def bucket_aggregates(count_sql: str = "count(*)") -> list[Column]:
    """Return the per-bucket count (``rows``), minimum (``low``) and maximum (``high``)."""
    return [
        expr(f"{count_sql} AS rows"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    ]
