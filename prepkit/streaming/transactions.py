"""Streaming jobs over the transactions table.

Duplicate transactions can arrive arbitrarily late, so no watermark could safely evict an id from
Spark's state store. Jobs that must count each transaction once deduplicate against their persisted
table instead, so executors hold no state that grows with the stream.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    stddev_samp,
    trunc,
    when,
)

from prepkit.functions.features import in_year
from prepkit.functions.pooling import pooled_mean, pooled_std
from prepkit.operators.duplicates import build_key_range_filter, filter_new_rows
from prepkit.operators.joins import HotKeys, decode_codes, skew_join
from prepkit.operators.missing import complete_cases
from prepkit.operators.outliers import Fence, Fences
from prepkit.plans.acquisition import (
    SALE_COLUMNS,
    first_record_per_parcel,
    last_sale_per_parcel,
)
from prepkit.plans.homes import SALE_YEAR, is_single_family, read_lookup_tables
from prepkit.sources.catalog import (
    PROPERTIES,
    SCHEMAS,
    TRANSACTIONS,
    to_ddl,
    read_stream,
    read_table,
    fingerprint_tables,
)
from prepkit.sources.merge_table import MergeTable
from prepkit.sources.snapshot import Snapshot
from prepkit.streaming.job import StreamJob, table_folder
from prepkit.workspace import local_table, materialize, scratch_folder

_SALE_SCHEMA = (
    "transaction_id bigint, parcelid bigint, transactiondate date, logerror double"
)
_LATEST_SCHEMA = (
    "parcelid bigint, transaction_id bigint, transactiondate date, logerror double"
)
_ENRICHED_SCHEMA = (
    f"{_SALE_SCHEMA}, id bigint, fips double, landuse string, status string"
)
_ALERT_SCHEMA = f"{_SALE_SCHEMA}, side string, excess double"
_MONTHLY_SCHEMA = """
    fips double, month date, n bigint, mean_logerror double, std_logerror double,
    mean_abs_error double, num_positive bigint"""
_RECORD_TYPES = {
    name: SCHEMAS[PROPERTIES][name]
    for name in ("parcelid", "id", "fips", "propertylandusetypeid")
}
_FENCE_SCHEMA = to_ddl(dict.fromkeys(Fence._fields, "double"))


def _read_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, TRANSACTIONS, SALE_COLUMNS)


def _deduplicate_sales(batch: DataFrame, batch_id: int, table: MergeTable) -> DataFrame:
    """Deduplicate ``batch`` and drop transactions that earlier batches wrote to ``table``."""
    if batch_id == 0:
        return batch.distinct()
    return filter_new_rows(batch, table.read(as_of=batch_id - 1), "transaction_id")


def _open_table_by_id(spark: SparkSession, folder: str, schema: str) -> MergeTable:
    """Open a table sorted by ``transaction_id``, so that id lookups avoid a full scan."""
    return MergeTable(spark, folder, schema, sorted_by="transaction_id")


def _join_first_record(
    sales_df: DataFrame, batch: DataFrame, data_dir: str, state_dir: str
) -> DataFrame:
    """Left join each parcel's first property record to ``sales_df``, derived from ``batch``.

    The first records are snapshotted once per version of the properties table, sorted by parcel id.
    Each batch reads only the key ranges around its parcels and passes only matching records to the
    join.
    """
    spark = batch.sparkSession

    def build_first_records() -> DataFrame:
        properties_df = read_table(spark, data_dir, PROPERTIES, list(_RECORD_TYPES))
        return first_record_per_parcel(properties_df).orderBy("parcelid")

    folder = (
        f"{state_dir}/first-records/{fingerprint_tables(spark, data_dir, [PROPERTIES])}"
    )
    records_df = Snapshot(spark, folder, to_ddl(_RECORD_TYPES)).read_through(
        build_first_records
    )
    pruned_df = records_df.where(build_key_range_filter(batch, "parcelid"))
    matched_df = pruned_df.join(
        batch.select("parcelid").distinct(), "parcelid", "left_semi"
    )
    return skew_join(
        sales_df, matched_df, ["parcelid"], "left", HotKeys.find(batch, ["parcelid"])
    )


def latest_transaction_job(
    spark: SparkSession, data_dir: str, state_dir: str
) -> StreamJob:
    """Build a job that upserts each parcel's latest transaction, despite duplicate or late rows."""
    table = MergeTable(
        spark, table_folder(state_dir), _LATEST_SCHEMA, last_sale_per_parcel
    )
    return StreamJob.merging(
        _read_sales_stream(spark, data_dir), state_dir, table, lambda batch, _: batch
    )


def enrichment_job(spark: SparkSession, data_dir: str, state_dir: str) -> StreamJob:
    """Build a job that appends each new transaction with its property record and status.

    The status is the first acquisition rule that the transaction fails, or ``accepted``.
    """
    table = _open_table_by_id(spark, table_folder(state_dir), _ENRICHED_SCHEMA)
    status = (
        when(isnull("id"), "no_property")
        .when(isnull("transactiondate"), "no_date")
        .when(~in_year(col("transactiondate"), SALE_YEAR), "other_year")
        .when(is_single_family(), "accepted")
        .otherwise("other_land_use")
    )

    def enrich_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        sales_df = _deduplicate_sales(batch, batch_id, table)
        joined_df = _join_first_record(sales_df, batch, data_dir, state_dir)
        decoded_df = decode_codes(
            joined_df, read_lookup_tables(batch.sparkSession, data_dir, ["landuse"])
        )
        return decoded_df.select(
            *SALE_COLUMNS, "id", "fips", "landuse", status.alias("status")
        )

    return StreamJob.merging(
        _read_sales_stream(spark, data_dir), state_dir, table, enrich_batch
    )


def monthly_error_job(spark: SparkSession, data_dir: str, state_dir: str) -> StreamJob:
    """Build a job that maintains ``logerror`` statistics per county FIPS code and sale month."""
    dedup_table = _open_table_by_id(
        spark, f"{state_dir}/counted", f"{_SALE_SCHEMA}, batch int"
    )
    stats_table = MergeTable(
        spark,
        table_folder(state_dir),
        _MONTHLY_SCHEMA,
        _merge_monthly_stats,
        max_parts=1,
    )

    def aggregate_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        new_sales_df = _deduplicate_sales(batch, batch_id, dedup_table).withColumn(
            "batch", lit(batch_id)
        )
        dedup_table.merge(new_sales_df, batch_id)
        sales_df = dedup_table.read().where(col("batch") == batch_id)
        error = col("logerror")
        return (
            _join_first_record(sales_df, sales_df, data_dir, state_dir)
            .where("fips IS NOT NULL")
            .groupBy("fips", trunc("transactiondate", "month").alias("month"))
            .agg(
                count("*").alias("n"),
                avg(error).alias("mean_logerror"),
                stddev_samp(error).alias("std_logerror"),
                avg(F.abs(error)).alias("mean_abs_error"),
                count_if(error >= 0).alias("num_positive"),
            )
        )

    return StreamJob.merging(
        complete_cases(_read_sales_stream(spark, data_dir)),
        state_dir,
        stats_table,
        aggregate_batch,
    )


def _merge_monthly_stats(parts: DataFrame) -> DataFrame:
    n, mean = col("n"), col("mean_logerror")
    return parts.groupBy("fips", "month").agg(
        F.sum(n).alias("n"),
        pooled_mean(n, mean).alias("mean_logerror"),
        pooled_std(n, mean, col("std_logerror")).alias("std_logerror"),
        pooled_mean(n, col("mean_abs_error")).alias("mean_abs_error"),
        F.sum("num_positive").alias("num_positive"),
    )


def outlier_alert_job(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    history_end: date = date(SALE_YEAR, 1, 1),
) -> StreamJob:
    """Build a job that appends an alert for each ``logerror`` outlier on or after ``history_end``.

    The outlier fences are fitted once on the transactions before that date and persisted. They are
    not refitted after a restart, even if more historical data has arrived in the meantime.
    """
    sale_date = col("transactiondate")
    error = col("logerror")

    def fit_fence() -> DataFrame:
        history_df = read_table(spark, data_dir, TRANSACTIONS, SALE_COLUMNS).where(
            sale_date < history_end
        )
        errors_df = materialize(
            history_df.select("transaction_id", error).distinct().select(error)
        )
        fence = Fences.fit(errors_df, ["logerror"]).by_column["logerror"]
        return local_table(spark, [fence], _FENCE_SCHEMA)

    fence_df = Snapshot(spark, f"{state_dir}/fences", _FENCE_SCHEMA).read_through(
        fit_fence
    )
    *_, lower, upper = map(lit, fence_df.first())
    outliers_df = _read_sales_stream(spark, data_dir).where(
        (sale_date >= history_end) & ~error.between(lower, upper)
    )
    alerts_df = outliers_df.withColumns(
        {
            "side": when(error < lower, "low").otherwise("high"),
            "excess": greatest(lower - error, error - upper),
        }
    )
    table = _open_table_by_id(spark, table_folder(state_dir), _ALERT_SCHEMA)
    return StreamJob.merging(
        alerts_df,
        state_dir,
        table,
        lambda batch, batch_id: _deduplicate_sales(batch, batch_id, table),
    )


def stream_latest_transaction(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available input and return the latest transaction for each parcel."""
    state_dir = state_dir or scratch_folder(spark, "latest")
    return latest_transaction_job(spark, data_dir, state_dir).catch_up()


def stream_enrich_transactions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available input and return each transaction with its property and status."""
    state_dir = state_dir or scratch_folder(spark, "enriched")
    return enrichment_job(spark, data_dir, state_dir).catch_up()


def stream_monthly_error(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available input and return the monthly error statistics."""
    state_dir = state_dir or scratch_folder(spark, "monthly")
    return monthly_error_job(spark, data_dir, state_dir).catch_up()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available input and return all outlier alerts."""
    state_dir = state_dir or scratch_folder(spark, "alerts")
    return outlier_alert_job(spark, data_dir, state_dir).catch_up()
