"""Incrementally refresh each parcel's latest sales as new batches are loaded."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from prepkit.functions.features import in_year
from prepkit.operators.ranking import latest_per_key
from prepkit.plans.homes import SALE_YEAR
from prepkit.sources.catalog import SCHEMAS, TRANSACTIONS, to_ddl, read_table
from prepkit.sources.merge_table import MergeTable
from prepkit.workspace import scratch_folder

INITIAL_LOAD_END = date(2017, 10, 1)


@dataclass(frozen=True)
class LastSales:
    """A persisted view of each parcel's sales on its latest sale date, if that is in ``year``.

    Sales after ``year`` are also stored, but filtered out on read. They prevent a late-arriving
    row with an older date from reinserting the parcel into the view.
    """

    table: MergeTable
    year: int

    @classmethod
    def open(
        cls, spark: SparkSession, table_dir: str, year: int = SALE_YEAR
    ) -> "LastSales":
        """Open the table stored in ``table_dir``. It is empty until the first merge."""

        def get_latest_sales(sales_df: DataFrame) -> DataFrame:
            return latest_per_key(sales_df, ["parcelid"], "transactiondate")

        return cls(
            MergeTable(
                spark, table_dir, to_ddl(SCHEMAS[TRANSACTIONS]), get_latest_sales
            ),
            year,
        )

    def merge(self, sales_df: DataFrame, load: int, *, rewrite: bool = False) -> None:
        """Merge ``sales_df`` as batch number ``load``. Idempotent, even after an interruption."""
        recent_df = sales_df.where(col("transactiondate") >= date(self.year, 1, 1))
        self.table.merge(recent_df, load, rewrite=rewrite)

    def selection(self, as_of: int | None = None) -> DataFrame:
        """Return the latest sales that fall in ``year``, optionally as of batch ``as_of``."""
        return self.table.read(as_of).where(in_year(col("transactiondate"), self.year))

    def changes(self, before: int, after: int) -> DataFrame:
        """Diff the view between two batches, returning each parcel's ``change`` and new state.

        Covers the parcels present in either version. A merge can only advance a parcel's sale date
        or add sales on that date, so comparing the date and row count is enough to detect a change.
        """
        old_df = self.selection(before).selectExpr(
            "parcelid", "transactiondate AS old_day"
        )
        new_df = self.selection(after).select(
            "parcelid", "transactiondate", "transaction_id"
        )
        parcels_df = (
            old_df.unionByName(new_df, allowMissingColumns=True)
            .groupBy("parcelid")
            .agg(
                F.max("old_day").alias("old_day"),
                count("old_day").alias("old_rows"),
                F.max("transactiondate").alias("transactiondate"),
                count("transactiondate").alias("num_rows"),
                F.max("transaction_id").alias("last_transaction_id"),
            )
        )
        change_expr = """CASE
            WHEN old_rows = 0 THEN 'insert'
            WHEN num_rows = 0 THEN 'delete'
            WHEN old_day = transactiondate AND old_rows = num_rows THEN 'same'
            ELSE 'update' END AS change"""
        return parcels_df.selectExpr(
            "parcelid",
            change_expr,
            "transactiondate",
            "num_rows",
            "last_transaction_id",
        )


def merge_new_transactions(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    initial_load_end: date = INITIAL_LOAD_END,
) -> DataFrame:
    """Run the initial load, merge the transactions loaded after it, and return the changes."""
    sales_df = read_table(spark, data_dir, TRANSACTIONS)
    is_initial_load = col("loaded_at") < lit(initial_load_end).cast("timestamp_ntz")
    last_sales = LastSales.open(spark, table_dir or scratch_folder(spark, "last-sales"))
    last_sales.merge(sales_df.where(is_initial_load), load=0)
    last_sales.merge(sales_df.where(~is_initial_load), load=1, rewrite=True)
    return last_sales.changes(before=0, after=1)
