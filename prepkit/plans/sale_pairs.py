"""Join sales to property records on ``parcelid`` for reports over all sale-property pairs.

The join is many-to-many and skewed, so a hot parcel can produce too many pairs to materialize. Each
join here first pre-aggregates one side to what its reports need, keeping their results exact.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from prepkit.functions.pooling import moment_matched_points
from prepkit.operators.joins import skew_join
from prepkit.operators.missing import complete_cases, normalize_missing
from prepkit.plans.homes import (
    county,
    home_age,
    find_hot_parcel_keys,
    with_error_columns,
)
from prepkit.sources.catalog import PROPERTIES, TRANSACTIONS, scan_table

# Frequency weight: the number of sale-property pairs that a row represents.
WEIGHT_COLUMN = "weight"


def read_sales_with_error(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read ``parcelid``, ``logerror`` and ``extra_columns`` for sales that have the first two."""
    sales_df = scan_table(
        spark, data_dir, TRANSACTIONS, ["parcelid", "logerror", *extra_columns]
    )
    return complete_cases(sales_df, ["parcelid", "logerror"])


def read_home_records(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str],
    *,
    complete: bool = False,
) -> DataFrame:
    """Read the properties' ``parcelid`` and ``columns``, plus ``age`` and ``county`` if derivable.

    If ``complete`` is true, records missing any selected column are filtered out at the scan.
    """
    homes_df = scan_table(spark, data_dir, PROPERTIES, ["parcelid", *columns])
    homes_df = complete_cases(homes_df) if complete else normalize_missing(homes_df)
    if "yearbuilt" in homes_df.columns:
        homes_df = homes_df.withColumn("age", home_age())
    if "fips" in homes_df.columns:
        homes_df = homes_df.withColumn("county", county())
    return homes_df


def build_weighted_pairs(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str],
    sales_df: DataFrame | None = None,
    *,
    complete: bool = False,
) -> DataFrame:
    """Build weighted rows that preserve the full join's counts, means, variances and covariances.

    Non-skewed parcels are joined as is, with a ``weight`` of 1. A hot parcel's sales are first
    aggregated into at most two rows per error sign, which avoids shuffling them and join fan-out.
    ``sales_df`` defaults to all sales with a ``logerror``. For ``complete``, see
    :func:`read_home_records`.
    """
    sales_df = with_error_columns(
        read_sales_with_error(spark, data_dir) if sales_df is None else sales_df
    )
    hot_sale_keys, hot_property_keys = find_hot_parcel_keys(spark, data_dir)
    is_hot = hot_sale_keys.holds_row() | hot_property_keys.holds_row()
    weighted_df = sales_df.where(~is_hot).selectExpr("*", f"1L AS {WEIGHT_COLUMN}")
    if hot_sale_keys or hot_property_keys:
        aggregated_df = (
            sales_df.where(is_hot)
            .groupBy("parcelid", "error_sign")
            .agg(moment_matched_points(col("abs_error")).alias("points"))
            .selectExpr(
                "parcelid",
                "error_sign",
                f"inline(points) AS (abs_error, {WEIGHT_COLUMN})",
            )
            .selectExpr(
                "*", "if(error_sign = 'negative', -abs_error, abs_error) AS logerror"
            )
        )
        weighted_df = weighted_df.unionByName(aggregated_df)
    homes_df = read_home_records(spark, data_dir, columns, complete=complete)
    return skew_join(homes_df, weighted_df, ["parcelid"], hot=hot_property_keys)


def errors_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one error row per sale and ``county``, with the matched record count as ``weight``."""
    county_counts_df = (
        read_home_records(spark, data_dir, ["fips"])
        .where("county IS NOT NULL")
        .groupBy("parcelid", "county")
        .agg(count("*").alias(WEIGHT_COLUMN))
    )
    errors_df = with_error_columns(
        skew_join(
            read_sales_with_error(spark, data_dir), county_counts_df, ["parcelid"]
        )
    )
    return errors_df.drop("parcelid", "logerror")


def error_by_home_group(
    spark: SparkSession, data_dir: str, homes_df: DataFrame, group_column: str
) -> DataFrame:
    """Aggregate the record count and mean sale errors of ``homes_df`` by ``group_column``.

    Each record matches every sale of its parcel; ``n`` counts those pairs and ``num_parcels`` the
    parcels with at least one. Both sides are pre-aggregated by parcel to avoid join fan-out.
    """
    sale_totals_df = (
        read_sales_with_error(spark, data_dir)
        .groupBy("parcelid")
        .agg(
            count("*").alias("sales"),
            F.sum("logerror").alias("error"),
            F.sum(F.abs("logerror")).alias("abs_error"),
        )
    )
    record_counts_df = homes_df.groupBy("parcelid", group_column).agg(
        count("*").alias("records")
    )
    return (
        record_counts_df.join(sale_totals_df, "parcelid", "left")
        .groupBy(group_column)
        .agg(
            expr("sum(records) AS num_properties"),
            expr("coalesce(sum(records * sales), 0) AS n"),
            expr("count(sales) AS num_parcels"),
            expr("sum(records * error) / sum(records * sales) AS mean_logerror"),
            expr("sum(records * abs_error) / sum(records * sales) AS mean_abs_error"),
        )
    )
