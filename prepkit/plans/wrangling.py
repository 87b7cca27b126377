"""Property data pipeline: clean, engineer features, deduplicate, split and scale."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide, when

from prepkit.functions.columns import require_columns
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.functions.features import any_positive, collapse_categories
from prepkit.operators.binning import quartile_class, quartile_label
from prepkit.operators.duplicates import drop_duplicates
from prepkit.operators.joins import decode_codes
from prepkit.operators.missing import (
    DenseSubset,
    FillCounts,
    complete_cases,
    drop_sparse,
    fill_constants,
    count_non_null_by_column,
    is_dense_row,
)
from prepkit.operators.profile import schema_info, summarize, table_shape
from prepkit.operators.quantiles import OUTER_QUARTILES, fit_quantiles
from prepkit.operators.reshape import (
    cast_codes_to_string,
    drop_columns,
    reindex_by_columns,
)
from prepkit.operators.sampling import Split, exact_split
from prepkit.plans.acquisition import acquire_properties, select_homes
from prepkit.plans.delivery import write_result
from prepkit.plans.homes import DEFAULT_FILLS, county, home_age, read_lookup_tables
from prepkit.plans.model_data import ModelData
from prepkit.sources.catalog import PROPERTIES, read_table
from prepkit.workspace import materialize, materialize_parquet

# Minimum fraction of non-null values required to keep a column.
HOME_COLUMN_FILL_THRESHOLD = 0.64
# Maps the assessor's column names to the names used in the analysis.
COLUMN_RENAMES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "area",
    "taxvaluedollarcnt": "home_value",
    "taxamount": "tax_amount",
}
# Categories to preserve; all others are collapsed into "Other".
KEPT_CATEGORIES = {
    "aircon": ("None", "Central"),
    "heating": ("None", "Central", "Floor/Wall"),
}
HOME_SIZES = ("small", "medium", "large")
# Composite key of a prepared row: a home sold twice on the same day has two logerror values.
KEY_COLUMNS = ("id", "logerror")

_FEATURE_INPUTS = (
    *COLUMN_RENAMES,
    *KEPT_CATEGORIES,
    "structuretaxvaluedollarcnt",
    "yearbuilt",
    "fips",
)
_DERIVED_COLUMNS = ("age", "openness", "tax_per_sqft", "est_tax_rate", "val_per_sqft")
CATEGORICAL_COLUMNS = ("county", "aircon", "heating", "home_size")
PREPARED_COLUMNS = (
    "id",
    "logerror",
    "bedrooms",
    "bathrooms",
    "area",
    "garagetotalsqft",
    "poolcnt",
    "tax_amount",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    *_DERIVED_COLUMNS,
    *CATEGORICAL_COLUMNS,
)

# The basic pipeline drops these ID columns and treats the numeric codes below as categorical.
_BASIC_DROPPED_COLUMNS = (
    "parcelid",
    "buildingqualitytypeid",
    "heatingorsystemtypeid",
    "propertylandusetypeid",
)
_BASIC_CODE_COLUMNS = ("yearbuilt", "censustractandblock")
_BASIC_REPORT_COLUMNS = ("id", "logerror", "fips", *_BASIC_CODE_COLUMNS)
_AUDITED_FIPS = 6059


def clean_homes(
    acquired_df: DataFrame, column_threshold: float = HOME_COLUMN_FILL_THRESHOLD
) -> DenseSubset:
    """Fill missing values with defaults, then drop sparse columns, then sparse rows.

    The filled table is materialized as Parquet because the next step rereads only a third of it.
    """
    return drop_sparse(
        materialize_parquet(fill_constants(acquired_df, DEFAULT_FILLS), "filled-homes"),
        column_threshold,
    )


def engineer_features(homes_df: DataFrame) -> DataFrame:
    """Add row-level features and filter to homes with a bedroom or a bathroom."""
    return with_features(homes_df).where(has_rooms())


def has_rooms() -> Column:
    """Return whether a home has a bedroom or a bathroom; null if missing counts leave it unknown."""
    return any_positive(col("bedrooms"), col("bathrooms"))


def with_features(homes_df: DataFrame) -> DataFrame:
    """Rename the assessor's columns and add row-level features."""
    require_columns(homes_df, _FEATURE_INPUTS, "feature engineering")
    area = col("area")
    bedrooms = col("bedrooms")
    bathrooms = col("bathrooms")
    homes_df = homes_df.withColumnsRenamed(COLUMN_RENAMES)
    collapsed_columns = {
        name: collapse_categories(col(name), categories)
        for name, categories in KEPT_CATEGORIES.items()
    }
    return homes_df.withColumns(
        {
            "age": home_age(),
            "openness": try_divide(area, bathrooms + bedrooms),
            "tax_per_sqft": try_divide("structuretaxvaluedollarcnt", area),
            "est_tax_rate": try_divide("tax_amount", "home_value"),
            "val_per_sqft": try_divide("home_value", area),
            "county": county(),
            **collapsed_columns,
        }
    )


def home_size(area_quartiles: Sequence[float | None]) -> Column:
    """Bin ``area`` into size labels using the given first and third quartiles."""
    return quartile_label("area", area_quartiles, HOME_SIZES)


def with_home_size(homes_df: DataFrame) -> DataFrame:
    """Add ``home_size`` by binning ``area`` on quartiles computed from ``homes_df``."""
    return homes_df.withColumn(
        "home_size", quartile_class(homes_df, "area", HOME_SIZES)
    )


def prepare_homes(cleaned_df: DataFrame) -> DataFrame:
    """Build the analysis table: derive features, drop unused columns and deduplicate."""
    return prepare_homes_with_quartiles(cleaned_df)[0]


def prepare_homes_with_quartiles(
    cleaned_df: DataFrame,
) -> tuple[DataFrame, Sequence[float | None]]:
    """Return the :func:`prepare_homes` table and the area quartiles used for ``home_size``.

    The deduplicated table is checkpointed. Quartiles are computed last, from that narrow table,
    and are weighted so that duplicate rows still count.
    """
    features_df = engineer_features(cleaned_df)
    columns = [name for name in PREPARED_COLUMNS if name != "home_size"]
    require_columns(features_df, columns, "the analysis table")
    deduped_df = materialize(
        drop_duplicates(features_df.selectExpr(*columns), "id", count_as="copies")
    )
    quartiles = fit_quantiles(deduped_df, ["area"], OUTER_QUARTILES, weight="copies")[
        "area"
    ]
    return (
        deduped_df.drop("copies").withColumn("home_size", home_size(quartiles)),
        quartiles,
    )


def split_homes(prepared_df: DataFrame, seed: int = DEFAULT_SEED) -> Split:
    """Assign complete cases to the same three splits as the property job."""
    return exact_split(complete_cases(prepared_df), KEY_COLUMNS, seed)


def wrangle_homes(acquired_df: DataFrame, seed: int = DEFAULT_SEED) -> ModelData:
    """Clean and prepare acquired homes, then split and scale the complete cases."""
    full_df = prepare_homes(clean_homes(acquired_df).table)
    return ModelData.build(full_df, complete_cases(full_df), "id", ["logerror"], seed)


def run_property_job(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> ModelData:
    """Acquire homes via the snapshot cache, clean and prepare, then split and scale complete cases."""
    return wrangle_homes(acquire_properties(spark, data_dir, snapshot_dir), seed)


def run_basic_property_job(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> ModelData:
    """Run the basic pipeline, which skips imputation and feature engineering.

    Drops sparse columns and incomplete rows, then deduplicates, splits and scales.
    """
    pruned_df = drop_sparse(
        materialize_parquet(select_homes(spark, data_dir), "homes"),
        HOME_COLUMN_FILL_THRESHOLD,
    ).table
    require_columns(pruned_df, _BASIC_REPORT_COLUMNS, "the plain recipe")
    complete_df = complete_cases(
        drop_columns(pruned_df, _BASIC_DROPPED_COLUMNS, strict=False)
    )
    full_df = materialize(
        cast_codes_to_string(drop_duplicates(complete_df, "id"), _BASIC_CODE_COLUMNS)
    )
    return ModelData.build(full_df, full_df, "id", ["logerror"], seed)


@dataclass(frozen=True)
class AcquisitionAudit:
    """Data quality reports on the acquired homes, before imputation."""

    acquired: DataFrame

    def missing_data(self, fips: int = _AUDITED_FIPS) -> DataFrame:
        """Report missing values per column, overall and for one county.

        Also reports whether default cleaning keeps the column and how many non-null values remain.
        """
        homes_df = self.acquired
        dense_columns = FillCounts.fit(homes_df).dense_columns()
        flags = {
            "in_county": col("fips") == fips,
            "survives": is_dense_row(homes_df, dense_columns),
        }
        missing_count_sql = "sum(num_rows - non_null)"
        counts_df = (
            count_non_null_by_column(
                homes_df.withColumns(flags), homes_df.columns, by=list(flags)
            )
            .groupBy("position")
            .agg(
                expr(f"{missing_count_sql} AS num_rows_missing"),
                expr(
                    f"100D * {missing_count_sql} / sum(num_rows) AS percent_rows_missing"
                ),
                expr(f"{missing_count_sql} FILTER (WHERE in_county) AS county_missing"),
                expr("sum(num_rows) FILTER (WHERE in_county) AS county_rows"),
                expr("sum(non_null) FILTER (WHERE survives) AS surviving"),
            )
        )
        is_kept = col("column_name").isin(dense_columns)
        return reindex_by_columns(
            counts_df, homes_df.columns, ["num_rows_missing", "surviving"]
        ).select(
            "column_name",
            "num_rows_missing",
            "percent_rows_missing",
            expr(f"county_missing / county_rows AS fraction_missing_{fips}"),
            is_kept.alias("kept"),
            when(is_kept, col("surviving")).alias("non_null_after"),
        )

    def rows_per_fips(self) -> DataFrame:
        """Count homes per county FIPS code."""
        return table_shape(complete_cases(self.acquired, ["fips"]), ["fips"]).drop(
            "num_columns"
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the missing-data report, row counts per FIPS code, schema and full profile."""
        return {
            "missing_data": self.missing_data(),
            "rows_per_fips": self.rows_per_fips(),
            "schema": schema_info(self.acquired),
            "profile": summarize(self.acquired),
        }


def run_acquisition_audit(spark: SparkSession, data_dir: str) -> AcquisitionAudit:
    """Acquire and materialize the homes once for reuse across all audit reports."""
    return AcquisitionAudit(materialize_parquet(select_homes(spark, data_dir), "homes"))


def audit_acquired_properties(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the missing-data report for the acquired homes.

    If ``tables_dir`` is set, write the report, row counts per FIPS code, schema and profile there.
    """
    return write_result(
        run_acquisition_audit(spark, data_dir), tables_dir
    ).missing_data()


def run_cleaning(spark: SparkSession, data_dir: str) -> DenseSubset:
    """Acquire and clean the homes; the result's ``table`` is the cleaned table."""
    return clean_homes(select_homes(spark, data_dir))


def clean_properties(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each cleaned home's ``logerror``, imputed columns and completeness.

    If ``tables_dir`` is set, write the cleaned table there, with only the retained columns and rows.
    """
    cleaned = write_result(run_cleaning(spark, data_dir), tables_dir)
    return cleaned.report("id", "logerror", *DEFAULT_FILLS)


def prepare_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full analysis table of sold homes, including rows with missing values."""
    return prepare_homes(run_cleaning(spark, data_dir).table)


def wrangle_properties(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Return the property job's complete cases with their split, raw features and scaled features.

    If ``tables_dir`` is set, write the full table, its profile, the three raw and three scaled
    splits, and their shapes there.
    """
    return write_result(
        run_property_job(spark, data_dir, snapshot_dir), tables_dir
    ).side_by_side()


def property_split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts for each of the property job's three splits."""
    return run_property_job(spark, data_dir).split.shapes()


def wrangle_properties_basic(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each home from the basic pipeline with its split and its codes cast to strings.

    If ``tables_dir`` is set, write the full table, its profile, and the raw and scaled splits there.
    """
    model_data = write_result(run_basic_property_job(spark, data_dir), tables_dir)
    return model_data.split.rows.select(*_BASIC_REPORT_COLUMNS, "split")


def engineer_property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features over the full properties table, including unsold properties."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    decoded_df = decode_codes(
        properties_df, read_lookup_tables(spark, data_dir, KEPT_CATEGORIES)
    )
    features_df = with_home_size(
        engineer_features(fill_constants(decoded_df, DEFAULT_FILLS))
    )
    return features_df.select("id", "area", *_DERIVED_COLUMNS, *CATEGORICAL_COLUMNS)
