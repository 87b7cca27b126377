"""Clean the full properties table and measure the data loss from each cleaning rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from prepkit.functions.columns import measure
from prepkit.operators.duplicates import drop_duplicates
from prepkit.operators.imputation import MedianImputer
from prepkit.operators.missing import (
    DenseSubset,
    FillCounts,
    drop_sparse,
    is_complete_row,
    threshold_sweep,
)
from prepkit.plans.delivery import write_result
from prepkit.plans.homes import MAIN_NUMERIC_COLUMNS
from prepkit.plans.wrangling import HOME_COLUMN_FILL_THRESHOLD
from prepkit.sources.catalog import PROPERTIES, scan_table

_CANDIDATE_PERCENTS = (50, 60, 64, 95)
_MODEL_INPUTS = (
    *MAIN_NUMERIC_COLUMNS,
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
)
# Model inputs that have no default fill value.
_COLUMNS_WITHOUT_DEFAULT = (
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "yearbuilt",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "taxamount",
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
)
_REGION_COLUMNS = ("regionidzip", "fips")


def run_roll_pruning(spark: SparkSession, data_dir: str) -> DenseSubset:
    """Drop sparse columns and rows at the default thresholds, leaving the rest in ``table``."""
    return drop_sparse(scan_table(spark, data_dir, PROPERTIES))


def drop_sparse_data(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report the completeness of each record left after dropping sparse columns and rows.

    If ``tables_dir`` is set, write the pruned table there.
    """
    return write_result(run_roll_pruning(spark, data_dir), tables_dir).report(
        "id", "parcelid"
    )


def missing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data retained at each candidate column fill threshold, to help choose one."""
    return threshold_sweep(scan_table(spark, data_dir, PROPERTIES), _CANDIDATE_PERCENTS)


def complete_case_loss_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per county code that would remain after dropping incomplete rows.

    Completeness is checked on all dense columns, on the model inputs, and on the model inputs after
    default fills. A county that never reports one of the required columns loses all its records.
    """
    properties_df = scan_table(spark, data_dir, PROPERTIES)
    required_columns = {
        "complete_dense": FillCounts.fit(properties_df).dense_columns(
            HOME_COLUMN_FILL_THRESHOLD
        ),
        "complete_raw": _MODEL_INPUTS,
        "complete_filled": _COLUMNS_WITHOUT_DEFAULT,
    }
    return properties_df.groupBy(measure("fips").alias("fips")).agg(
        count("*").alias("num_rows"),
        *(
            count_if(is_complete_row(properties_df, columns)).alias(name)
            for name, columns in required_columns.items()
        ),
    )


def impute_property_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing model inputs so that no record has to be dropped.

    Uses the median of the record's ZIP code, falling back to the county median and then the global
    median. ``imputed_columns`` lists the columns that were imputed.
    """
    properties_df = scan_table(
        spark, data_dir, PROPERTIES, ["id", *_COLUMNS_WITHOUT_DEFAULT, *_REGION_COLUMNS]
    )
    imputer = MedianImputer.fit(
        properties_df, _COLUMNS_WITHOUT_DEFAULT, _REGION_COLUMNS
    )
    return imputer.transform(properties_df, list_as="imputed_columns").drop(
        *_REGION_COLUMNS
    )


def drop_duplicate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records on all columns except ``id``, with each group's size in ``copies``."""
    return drop_duplicates(
        scan_table(spark, data_dir, PROPERTIES), "id", count_as="copies"
    )
