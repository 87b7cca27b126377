"""Percentile bootstrap confidence intervals for group means, suitable for heavy-tailed data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from prepkit.functions import kernels
from prepkit.functions.columns import measure_sql, quote_all, weight_sql
from prepkit.functions.draws import DEFAULT_SEED, random_long
from prepkit.operators.missing import complete_cases


def bootstrap_mean_intervals(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    weight: str | None = None,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each group's ``n``, exact mean, and bootstrap bounds ``ci_low`` and ``ci_high``.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): in every resample, each row is drawn
    a Poisson(1) number of times. Each task resamples its partition and emits only a count and a sum
    per group and resample, so the data is scanned once and no group has to fit in a single task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values_df = (
        complete_cases(df, [*by, column])
        .selectExpr(
            f"struct({', '.join(quote_all(by))}) AS group",
            f"{measure_sql(column)} AS value",
            f"{weight_sql(weight)} AS weight",
        )
        .groupBy("group", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("group_id", xxhash64("group"))
        .withColumn("draw", random_long(["group", "value"], seed, "bootstrap"))
        # Rows are small but CPU-intensive, so AQE must not coalesce these partitions by size.
        .repartition(num_partitions, "draw")
        .sortWithinPartitions("group_id")
    )
    schema = StructType(
        [
            values_df.schema["group"],
            *StructType.fromDDL(kernels.RESAMPLED_TOTALS_SCHEMA),
        ]
    )
    min_max_aggs = expr("min(low) AS low"), expr("max(high) AS high")
    percentiles_sql = f"array({(1 - confidence) / 2}D, {(1 + confidence) / 2}D)"
    clamped_exprs = [
        f"least(greatest({x}, low), high)" for x in ("mean", "ends[0]", "ends[1]")
    ]
    return (
        values_df.mapInArrow(
            partial(kernels.resampled_totals, resamples=resamples), schema
        )
        .selectExpr("group", "low", "high", "posexplode(arrays_zip(sizes, totals))")
        .groupBy("group", "pos")
        .agg(
            expr("sum(col.sizes) AS size"),
            expr("sum(col.totals) AS total"),
            *min_max_aggs,
        )
        .where("size > 0")
        .groupBy("group")
        .agg(
            expr("bigint(max(size) FILTER (WHERE pos = 0)) AS n"),
            expr("max(total / size) FILTER (WHERE pos = 0) AS mean"),
            expr(
                f"percentile(total / size, {percentiles_sql}) FILTER (WHERE pos > 0) AS ends"
            ),
            *min_max_aggs,
        )
        .selectExpr("group.*", "n", *clamped_exprs)
        .toDF(*by, "n", f"mean_{column}", "ci_low", "ci_high")
    )
