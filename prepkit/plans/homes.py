"""Business rules and derived columns shared by the property jobs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from prepkit.functions.features import years_since, map_codes, sign_label
from prepkit.operators.joins import HotKeys
from prepkit.sources.catalog import PROPERTIES, TRANSACTIONS, read_lookup, scan_table

SALE_YEAR = 2017
# Home ages are calculated as of this year.
AGE_REFERENCE_YEAR = 2022
# County names by FIPS code.
COUNTIES = {6037: "LA County", 6059: "Orange County", 6111: "Ventura County"}
# Land uses classified as single-family.
SINGLE_FAMILY_LAND_USES = (
    "Single Family Residential",
    "Inferred Single Family Residential",
)
# Lookup table name for each description column.
LOOKUP_TABLES = {
    "aircon": "airconditioningtype",
    "architecture": "architecturalstyletype",
    "building_class": "buildingclasstype",
    "heating": "heatingorsystemtype",
    "landuse": "propertylandusetype",
    "story": "storytype",
    "construct_type": "typeconstructiontype",
}
# Default values for the columns that assessors leave blank to mean "none" or "one".
DEFAULT_FILLS = {
    "heating": "None",
    "aircon": "None",
    "basementsqft": 0,
    "garagecarcnt": 0,
    "garagetotalsqft": 0,
    "poolcnt": 0,
    "unitcnt": 1,
}
# The main numeric columns of the properties table.
MAIN_NUMERIC_COLUMNS = (
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "garagetotalsqft",
    "poolcnt",
    "taxamount",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "yearbuilt",
)
# Bin edges for home age, in years.
AGE_BANDS = (0, 25, 50, 100)
ERROR_COLUMNS = ("abs_error", "error_sign")


def read_lookup_tables(
    spark: SparkSession, data_dir: str, column_names: Iterable[str] = LOOKUP_TABLES
) -> dict[str, DataFrame]:
    """Read the lookup tables for the given description columns."""
    return {
        name: read_lookup(spark, data_dir, LOOKUP_TABLES[name]) for name in column_names
    }


def county() -> Column:
    """Map ``fips`` to a county name, or to null for codes not in ``COUNTIES``."""
    return map_codes(col("fips"), COUNTIES)


def home_age() -> Column:
    """Return the home's age in years, negative if it was built after the reference year."""
    return years_since(AGE_REFERENCE_YEAR, col("yearbuilt"))


def is_single_family() -> Column:
    """Return whether the decoded ``landuse`` is a single-family land use."""
    return col("landuse").isin(*SINGLE_FAMILY_LAND_USES)


def with_error_columns(sales: DataFrame) -> DataFrame:
    """Add the absolute value (``abs_error``) and sign (``error_sign``) of ``logerror``."""
    log_error = col("logerror")
    return sales.withColumns(
        {"abs_error": F.abs(log_error), "error_sign": sign_label(log_error)}
    )


def find_hot_parcel_keys(spark: SparkSession, data_dir: str) -> list[HotKeys]:
    """Find the hot ``parcelid`` keys in the transactions and properties tables, in that order."""
    join_keys = ["parcelid"]
    dfs = [
        scan_table(spark, data_dir, name, join_keys)
        for name in (TRANSACTIONS, PROPERTIES)
    ]
    return HotKeys.find_each(dfs, join_keys)
