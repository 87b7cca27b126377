"""City lookups from a manually maintained, wide-format table of each city's zip codes."""

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators.joins import GroupFacts
from prepkit.operators.reshape import melt, union_tables
from prepkit.plans.sale_pairs import error_by_home_group
from prepkit.sources.catalog import CITY_ZIPS, PROPERTIES, read_table


def melt_city_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the city table to one ``(city, regionidzip)`` row per non-null cell."""
    return melt(read_table(spark, data_dir, CITY_ZIPS), ["city"], "regionidzip")


def stack_zip_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the zip codes from the property records and the city table."""
    properties = read_table(spark, data_dir, PROPERTIES, ["id", "regionidzip"])
    return union_tables(properties, melt_city_zips(spark, data_dir))


def error_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean estimate error per city.

    A sale counts toward every city that lists its zip code, or toward a null city if none does.
    """
    city_lookup = GroupFacts.compute(
        melt_city_zips(spark, data_dir).distinct(), ["regionidzip"]
    )
    properties = read_table(spark, data_dir, PROPERTIES, ["parcelid", "regionidzip"])
    homes = city_lookup.attach_to(properties, "left")
    return (
        error_by_home_group(spark, data_dir, homes, "city")
        .where("n > 0")
        .drop("num_properties")
    )
