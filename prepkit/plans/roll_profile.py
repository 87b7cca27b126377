"""Data profiling for the full properties table: schema, distributions and missing values."""

from pyspark.sql import DataFrame, SparkSession

from prepkit.functions.columns import numeric_columns, text_columns
from prepkit.operators import binning, profile
from prepkit.plans.homes import MAIN_NUMERIC_COLUMNS
from prepkit.sources.catalog import PROPERTIES, scan_table

_ID_COLUMNS = ("id", "parcelid")
RANK_ERROR = 0.001


def summarize_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single report of non-null counts, statistics, nulls, frequencies and bins."""
    return profile.summarize(scan_table(spark, data_dir, PROPERTIES), keys=["id"])


def property_schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    return profile.schema_info(scan_table(spark, data_dir, PROPERTIES))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of each numeric column."""
    properties_df = scan_table(spark, data_dir, PROPERTIES)
    return profile.describe(properties_df, numeric_columns(properties_df, _ID_COLUMNS))


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's quartiles to a 0.1% rank error, using fewer scans."""
    properties_df = scan_table(spark, data_dir, PROPERTIES)
    columns = numeric_columns(properties_df, _ID_COLUMNS)
    return profile.estimate_percentiles(
        properties_df, columns, [25, 50, 75], RANK_ERROR
    )


def text_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value counts of each string column, ranked by frequency."""
    properties_df = scan_table(spark, data_dir, PROPERTIES)
    return profile.value_counts(properties_df, text_columns(properties_df))


def numeric_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each numeric column's values in ten equal-width, right-closed bins."""
    properties_df = scan_table(spark, data_dir, PROPERTIES)
    return binning.binned_counts(
        properties_df, numeric_columns(properties_df, _ID_COLUMNS)
    )


def property_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-bin histograms of the main numeric columns."""
    return binning.histograms(
        scan_table(spark, data_dir, PROPERTIES, MAIN_NUMERIC_COLUMNS),
        MAIN_NUMERIC_COLUMNS,
    )


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column."""
    return profile.nulls_by_column(scan_table(spark, data_dir, PROPERTIES))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records by their number of missing values."""
    return profile.nulls_by_row(scan_table(spark, data_dir, PROPERTIES), keys=["id"])


def null_rate_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null rate per county, to reveal fields that a county never reports."""
    return profile.null_rate_by_group(
        scan_table(spark, data_dir, PROPERTIES), ["fips"], ["id"]
    )
