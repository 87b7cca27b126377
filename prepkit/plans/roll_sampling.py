"""Sampling, splitting and scaling for the full properties and transactions tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from prepkit.functions.draws import DEFAULT_SEED
from prepkit.functions.features import in_year
from prepkit.operators.joins import HotKeys, skew_join
from prepkit.operators.sampling import (
    CHART_SAMPLE_SIZE,
    Split,
    exact_split,
    sample_rows,
    stable_split,
)
from prepkit.operators.scaling import MinMaxScaler
from prepkit.plans.delivery import write_result
from prepkit.plans.homes import MAIN_NUMERIC_COLUMNS, SALE_YEAR
from prepkit.sources.catalog import PROPERTIES, TRANSACTIONS, read_table
from prepkit.workspace import materialize_parquet

_SAMPLE_COLUMNS = (
    "id",
    "parcelid",
    "fips",
    "regionidzip",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
)


def sample_properties(
    spark: SparkSession,
    data_dir: str,
    n: int = CHART_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of exactly ``n`` property records."""
    return sample_rows(
        read_table(spark, data_dir, PROPERTIES, _SAMPLE_COLUMNS), n, ["id"], seed
    )


def run_roll_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> Split:
    """Split the properties, with all columns, into train, validate and test sets of exact sizes."""
    return exact_split(read_table(spark, data_dir, PROPERTIES), ["id"], seed)


def split_three_way(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the split assignment of each property record.

    If ``tables_dir`` is set, write the three splits (with all columns) and their shapes there.
    """
    split = write_result(run_roll_split(spark, data_dir), tables_dir)
    return split.rows.select("id", "parcelid", "split")


def approx_stable_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each transaction's row count and its split, which is stable as the table grows."""
    transactions_df = (
        read_table(spark, data_dir, TRANSACTIONS, ["transaction_id", "parcelid"])
        .groupBy("transaction_id", "parcelid")
        .agg(count("*").alias("copies"))
    )
    return stable_split(transactions_df, ["transaction_id"], seed).rows


@dataclass(frozen=True)
class ScaledProperties:
    """The properties table with sold homes flagged ``in_fit``, and the scaler fitted on them."""

    roll: DataFrame
    scaler: MinMaxScaler

    def scaled(self) -> DataFrame:
        """Return all records with the main numeric columns scaled."""
        return self.scaler.transform(self.roll).drop(*MAIN_NUMERIC_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        """Return the scaled records, and the fitted scaler ranges for reuse."""
        return {
            "scaled": self.scaled(),
            "scaler": self.scaler.to_table(self.roll.sparkSession),
        }


def run_roll_scaling(spark: SparkSession, data_dir: str) -> ScaledProperties:
    """Fit a min-max scaler on the homes sold in ``SALE_YEAR``."""
    sold_df = (
        read_table(spark, data_dir, TRANSACTIONS, ["parcelid", "transactiondate"])
        .where(in_year(col("transactiondate"), SALE_YEAR))
        .groupBy("parcelid")
        .agg(lit(True).alias("in_fit"))
    )
    properties_df = read_table(
        spark, data_dir, PROPERTIES, ["id", "parcelid", *MAIN_NUMERIC_COLUMNS]
    )
    sold_df = materialize_parquet(sold_df, "sold-parcels")
    hot_keys = HotKeys.find(properties_df, ["parcelid"])
    scaler = MinMaxScaler.fit(
        skew_join(properties_df, sold_df, ["parcelid"], "left_semi", hot_keys),
        MAIN_NUMERIC_COLUMNS,
    )
    flagged_df = skew_join(properties_df, sold_df, ["parcelid"], "left", hot_keys)
    return ScaledProperties(
        flagged_df.drop("parcelid").fillna({"in_fit": False}), scaler
    )


def minmax_scale_properties(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Min-max scale all properties using the ranges fitted on the sold homes.

    If ``tables_dir`` is set, write the scaled records there, with the fitted ranges for reuse.
    """
    return write_result(run_roll_scaling(spark, data_dir), tables_dir).scaled()
