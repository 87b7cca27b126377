"""Iterative outlier removal, recomputing the Tukey fences at each step until no outliers remain.

The rows left after any step form a contiguous range of the sorted values, so every step can be
computed from a histogram. Spark counts the values in coarse buckets, the driver computes the steps
from those counts, and Spark refines the buckets that contain a quartile or a fence. Once each of
these holds a single distinct value, the steps are exact. Many steps share each scan, so only a few
scans are needed.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from prepkit.functions.cells import bucket_aggregates, linear_bucket_sql, log_bucket
from prepkit.functions.columns import measure
from prepkit.operators.outliers import TUKEY_K, compute_fences
from prepkit.workspace import local_table

# These bound the histogram size: see ``log_bucket`` for the first scan; each later scan adds at
# most ``_BUCKETS_PER_SCAN * PARTS_PER_CELL`` buckets.
_HISTOGRAM_RESOLUTION = 64
_BUCKETS_PER_SCAN = 64
PARTS_PER_CELL = 2_048

_PARENT_BUCKET_SCHEMA = "value double, low double, high double, rows bigint"
_STEP_SCHEMA = "round_number int, rows_in bigint, lower_fence double, upper_fence double, rows_removed bigint"


@dataclass(frozen=True)
class TrimResult:
    """The remaining rows, and one summary row per step through the first that removed nothing."""

    remaining: DataFrame
    steps: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by name."""
        return {"remaining": self.remaining, "steps": self.steps}


def trim_until_stable(df: DataFrame, column: str, k: float = TUKEY_K) -> TrimResult:
    """Remove outliers in ``column`` until convergence, dropping rows where it is missing.

    Removed rows are never restored, even if a later step widens the fences.
    """
    value = measure(column)
    values_df = df.select(value.alias("value")).where("value IS NOT NULL")
    histogram = _Histogram.count(values_df, log_bucket(_HISTOGRAM_RESOLUTION))
    steps = _compute_trim_steps(histogram, k)
    while histogram.guessed:
        histogram = histogram.refined(values_df)
        steps = _compute_trim_steps(histogram, k)
    lower = max((step.lower_fence for step in steps), default=None)
    upper = min((step.upper_fence for step in steps), default=None)
    return TrimResult(
        df.where(value.between(lower, upper)),
        local_table(df.sparkSession, steps, _STEP_SCHEMA),
    )


@dataclass
class _Histogram:
    """Buckets sorted by value. Lookups that interpolate within a bucket add it to ``guessed``."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    guessed: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        order = np.argsort(self.low)
        self.rows, self.low, self.high = (
            self.rows[order],
            self.low[order],
            self.high[order],
        )
        self.start = np.concatenate([[0], np.cumsum(self.rows)])

    @classmethod
    def count(cls, values_df: DataFrame, *bucket_exprs: Column) -> "_Histogram":
        """Build a histogram by grouping ``values_df`` on ``bucket_exprs``."""
        buckets_df = values_df.groupBy(*bucket_exprs).agg(*bucket_aggregates())
        return cls(
            *(
                array.to_numpy()
                for array in buckets_df.select("rows", "low", "high").toArrow()
            )
        )

    def refined(self, values_df: DataFrame) -> "_Histogram":
        """Return a new histogram with the first batch of interpolated buckets split in one scan."""
        indices = list(dict.fromkeys(self.guessed))[:_BUCKETS_PER_SCAN]
        parent_rows = zip(
            self.low[indices], self.low[indices], self.high[indices], self.rows[indices]
        )
        parents_df = local_table(
            values_df.sparkSession, parent_rows, _PARENT_BUCKET_SCHEMA
        )
        # Every bucket is nested in an initial log bucket, which can serve as an equi-join key.
        coarse_bucket = log_bucket(_HISTOGRAM_RESOLUTION)
        matched_df = (
            values_df.select("value", coarse_bucket)
            .join(
                broadcast(parents_df.select("*", coarse_bucket).drop("value")), "cell"
            )
            .where("value >= low AND value <= high")
        )
        subrange_sql = linear_bucket_sql("low", "high", PARTS_PER_CELL)
        sub_bucket = expr(f"if(rows > {PARTS_PER_CELL}, {subrange_sql}, value)")
        sub_histogram = self.count(matched_df, col("low").alias("parent"), sub_bucket)
        return _Histogram(
            np.append(np.delete(self.rows, indices), sub_histogram.rows),
            np.append(np.delete(self.low, indices), sub_histogram.low),
            np.append(np.delete(self.high, indices), sub_histogram.high),
        )

    def value_at(self, rank: float) -> float:
        """Return the value at a zero-based rank, interpolating linearly between adjacent ranks."""
        lower = self._ranked(math.floor(rank))
        upper = self._ranked(math.ceil(rank))
        return lower + (upper - lower) * (rank - math.floor(rank))

    def _ranked(self, rank: int) -> float:
        bucket = int(np.searchsorted(self.start, rank, "right")) - 1
        width = self.high[bucket] - self.low[bucket]
        if width:
            self.guessed.append(bucket)
        return float(
            self.low[bucket] + width * (rank - self.start[bucket]) / self.rows[bucket]
        )

    def count_below(self, threshold: float) -> int:
        """Return the number of values strictly below ``threshold``."""
        bucket = int(np.searchsorted(self.high, threshold, "left"))
        if bucket == len(self.rows) or threshold <= self.low[bucket]:
            return int(self.start[bucket])
        self.guessed.append(bucket)
        fraction = (threshold - self.low[bucket]) / (
            self.high[bucket] - self.low[bucket]
        )
        return int(self.start[bucket] + self.rows[bucket] * fraction)


class _TrimStep(NamedTuple):
    number: int
    rows_in: int
    lower_fence: float
    upper_fence: float
    rows_removed: int


def _compute_trim_steps(histogram: _Histogram, k: float) -> list[_TrimStep]:
    """Compute the trim steps, tracking the remaining rows as the rank range ``[start, end)``."""
    steps = []
    start, end = 0, int(histogram.start[-1])
    while num_rows := end - start:
        q1, q3 = (histogram.value_at(start + p * (num_rows - 1)) for p in (0.25, 0.75))
        lower, upper = compute_fences(q1, q3, k)
        start = min(max(start, histogram.count_below(lower)), end)
        end = max(
            min(end, histogram.count_below(math.nextafter(upper, math.inf))), start
        )
        steps.append(
            _TrimStep(len(steps) + 1, num_rows, lower, upper, num_rows - (end - start))
        )
        if end - start == num_rows:
            break
    return steps
