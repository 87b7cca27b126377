"""Outlier detection for the full properties table and the estimate errors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from prepkit.functions.columns import float_columns
from prepkit.operators.outliers import Fences, group_fence_report, group_outliers
from prepkit.operators.trimming import TrimResult, trim_until_stable
from prepkit.plans.delivery import write_result
from prepkit.plans.homes import MAIN_NUMERIC_COLUMNS
from prepkit.plans.roll_profile import RANK_ERROR
from prepkit.sources.catalog import PROPERTIES, TRANSACTIONS, read_table, scan_table

# Columns with right-skewed distributions.
_SKEWED_COLUMNS = (
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
)
_SCREENED_COLUMNS = tuple(
    sorted(name for name in MAIN_NUMERIC_COLUMNS if name != "poolcnt")
)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences and outlier counts for each floating-point column."""
    properties_df = scan_table(spark, data_dir, PROPERTIES)
    return Fences.fit(properties_df, float_columns(properties_df)).report(properties_df)


def upper_outlier_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount by which each skewed column exceeds its upper fence, per record."""
    properties_df = scan_table(spark, data_dir, PROPERTIES, ["id", *_SKEWED_COLUMNS])
    return (
        Fences.fit(properties_df, _SKEWED_COLUMNS)
        .add_upper_excess(properties_df)
        .drop(*_SKEWED_COLUMNS)
    )


@dataclass(frozen=True)
class OutlierScreening:
    """The properties table and the IQR fences fitted on its screened columns."""

    roll: DataFrame
    fences: Fences

    def flags(self) -> DataFrame:
        """Return each record's outlier flag and the columns that triggered it."""
        return self.fences.flag(self.roll).select("id", "is_outlier", "outlier_columns")

    def tables(self) -> dict[str, DataFrame]:
        """Return the outlier flags and the count of flagged records."""
        return {"flags": self.flags(), "flagged_rows": self.fences.tally(self.roll)}


def run_outlier_screening(spark: SparkSession, data_dir: str) -> OutlierScreening:
    """Fit IQR fences on the screened columns of the properties table."""
    properties_df = scan_table(spark, data_dir, PROPERTIES, ["id", *_SCREENED_COLUMNS])
    return OutlierScreening(properties_df, Fences.fit(properties_df, _SCREENED_COLUMNS))


def flag_outliers(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Flag the records outside the IQR fences in any screened column, and list those columns.

    If ``tables_dir`` is set, write the flags and the count of flagged records there.
    """
    return write_result(run_outlier_screening(spark, data_dir), tables_dir).flags()


def zip_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the homes whose assessed value is an outlier within their ZIP code."""
    properties_df = scan_table(
        spark, data_dir, PROPERTIES, ["id", "regionidzip", "taxvaluedollarcnt"]
    )
    outliers_df = group_outliers(properties_df, "taxvaluedollarcnt", ["regionidzip"])
    return outliers_df.select(
        *properties_df.columns, "lower_fence", "upper_fence", "side"
    )


def approx_fences_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate fences and exact outlier counts for value per square foot, by ZIP code."""
    ratio_columns = ["taxvaluedollarcnt", "calculatedfinishedsquarefeet"]
    properties_df = read_table(
        spark, data_dir, PROPERTIES, ["regionidzip", *ratio_columns]
    )
    prices_df = properties_df.select(
        "regionidzip", try_divide(*ratio_columns).alias("val_per_sqft")
    )
    return group_fence_report(
        prices_df, "val_per_sqft", ["regionidzip"], rank_error=RANK_ERROR
    )


def run_error_trimming(spark: SparkSession, data_dir: str) -> TrimResult:
    """Iteratively remove transactions with an outlier ``logerror`` until no outliers remain."""
    return trim_until_stable(read_table(spark, data_dir, TRANSACTIONS), "logerror")


def error_trimming_steps(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the fences and the number of transactions removed in each trimming iteration.

    If ``tables_dir`` is set, write the iteration history and the remaining transactions there.
    """
    return write_result(run_error_trimming(spark, data_dir), tables_dir).steps
