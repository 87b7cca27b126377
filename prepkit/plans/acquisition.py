"""Build the study dataset from the property, transaction and code lookup tables."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    max_by,
    when,
)

from prepkit.functions.features import in_year
from prepkit.operators.duplicates import find_duplicate_keys
from prepkit.operators.joins import decode_codes, skew_join
from prepkit.operators.missing import complete_cases, normalize_missing
from prepkit.operators.ranking import first_per_key, latest_per_key
from prepkit.operators.reshape import move_keys_first
from prepkit.plans.homes import (
    LOOKUP_TABLES,
    SALE_YEAR,
    find_hot_parcel_keys,
    is_single_family,
    read_lookup_tables,
)
from prepkit.sources import files
from prepkit.sources.catalog import (
    PROPERTIES,
    SCHEMAS,
    TRANSACTIONS,
    to_ddl,
    read_table,
    scan_table,
    table_path,
    fingerprint_tables,
)
from prepkit.sources.jdbc import DEFAULT_CONNECTIONS
from prepkit.sources.loading import load_from_database
from prepkit.sources.snapshot import Snapshot
from prepkit.workspace import scratch_folder, shared_folder

ACQUIRED_SCHEMA = {
    **SCHEMAS[PROPERTIES],
    "logerror": "double",
    **dict.fromkeys(LOOKUP_TABLES, "string"),
}
SALE_COLUMNS = ("transaction_id", "parcelid", "transactiondate", "logerror")
_SOURCE_TABLES = (PROPERTIES, TRANSACTIONS, *LOOKUP_TABLES.values())
_MAX_PUSHDOWN_CODES = 1_000


def select_homes(
    spark: SparkSession, data_dir: str, year: int = SALE_YEAR
) -> DataFrame:
    """Return single-family homes last sold in ``year``, with ``logerror`` and code descriptions.

    Parcels resold in a later year are excluded. Every sale on a parcel's latest date is joined to
    each of its property records, so a home can appear more than once. Empty strings become null.
    """
    # Earlier sales can be filtered out, but later ones are needed to exclude resold parcels.
    sales = read_table(spark, data_dir, TRANSACTIONS, SALE_COLUMNS[1:]).where(
        col("transactiondate") >= date(year, 1, 1)
    )
    hot_sale_keys, hot_property_keys = find_hot_parcel_keys(spark, data_dir)
    latest_sales = (
        latest_per_key(sales, ["parcelid"], "transactiondate", hot=hot_sale_keys)
        .where(in_year(col("transactiondate"), year))
        .drop("transactiondate")
    )
    # Decode and filter on land use first to reduce the number of wide rows in the shuffle.
    lookups = read_lookup_tables(spark, data_dir)
    properties = scan_table(spark, data_dir, PROPERTIES)
    land_uses = lookups.pop("landuse")
    codes = (
        land_uses.toDF("code", "landuse")
        .where(is_single_family())
        .take(_MAX_PUSHDOWN_CODES)
    )
    if len(codes) < _MAX_PUSHDOWN_CODES:
        # A filter on the code is pushed down to the scan, unlike one on the description.
        properties = properties.where(
            col(land_uses.columns[0]).isin([row.code for row in codes])
        )
    homes = decode_codes(properties, {"landuse": land_uses}).where(is_single_family())
    sold_homes = skew_join(
        latest_sales, homes, ["parcelid"], "inner", hot_sale_keys, hot_property_keys
    )
    decoded = decode_codes(sold_homes, lookups).selectExpr(*ACQUIRED_SCHEMA)
    return normalize_missing(decoded, empty_text=True)


def acquire_properties(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Return :func:`select_homes`, cached in a CSV snapshot written by the first successful run.

    An explicit ``snapshot_dir`` is never invalidated, even if the sources change. The default
    snapshot is stored under ``spark.checkpoint.dir`` and shared with later applications. It is
    rebuilt when the source files change, and is still used if they are deleted.
    """
    snapshot = _get_snapshot(
        spark, snapshot_dir or _default_snapshot_dir(spark, data_dir)
    )
    return snapshot.read_through(lambda: select_homes(spark, data_dir))


def acquire_from_database(
    spark: SparkSession,
    database: str,
    snapshot_dir: str,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """:func:`acquire_properties` straight from a database that is named in the settings.

    Each of the nine tables is read once, in parallel. Once the snapshot is complete, the database
    is not asked again, and the property job can run from the same ``snapshot_dir``.
    """

    def load_and_select() -> DataFrame:
        data_dir = scratch_folder(spark, "source-tables")
        for name in _SOURCE_TABLES:
            num_connections = 1 if name in LOOKUP_TABLES.values() else connections
            load_from_database(
                spark, data_dir, name, database, connections=num_connections
            )
        return select_homes(spark, data_dir)

    return _get_snapshot(spark, snapshot_dir).read_through(load_and_select)


def _get_snapshot(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    return Snapshot(spark, snapshot_dir, to_ddl(ACQUIRED_SCHEMA), "csv")


def _default_snapshot_dir(spark: SparkSession, data_dir: str) -> str:
    root = f"{shared_folder(spark)}/acquired-homes-{hashlib.sha256(data_dir.encode()).hexdigest()}"
    if all(files.exists(spark, table_path(data_dir, name)) for name in _SOURCE_TABLES):
        return f"{root}/{fingerprint_tables(spark, data_dir, _SOURCE_TABLES)}"
    version_dirs = [f"{root}/{name}" for name in files.list_names(spark, root)]
    complete_dirs = [
        path for path in version_dirs if _get_snapshot(spark, path).complete_path()
    ]
    return max(
        complete_dirs, key=lambda path: files.modified_at(spark, path), default=root
    )


def last_sale_per_parcel(sales: DataFrame) -> DataFrame:
    """Return each parcel's latest dated sale, breaking ties by highest ``transaction_id``."""
    newest_first = [desc("transactiondate"), desc("transaction_id")]
    return first_per_key(
        complete_cases(sales, ["transactiondate"]), ["parcelid"], newest_first
    )


def first_record_per_parcel(properties: DataFrame) -> DataFrame:
    """Deduplicate property records by parcel, keeping the one with the lowest ``id``."""
    return first_per_key(properties, ["parcelid"], [asc("id")])


def acquire_one_row_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per geocoded parcel sold in the study year, with all codes decoded.

    Joins each parcel's first record that has coordinates to its latest sale within that year.
    All land uses are included.
    """
    sales = read_table(spark, data_dir, TRANSACTIONS, SALE_COLUMNS)
    latest_sales = last_sale_per_parcel(
        sales.where(in_year(col("transactiondate"), SALE_YEAR))
    )
    geocoded = complete_cases(
        scan_table(spark, data_dir, PROPERTIES), ["latitude", "longitude"]
    )
    parcels = normalize_missing(first_record_per_parcel(geocoded)).join(
        latest_sales, "parcelid"
    )
    return decode_codes(
        move_keys_first(parcels, ["id"]), read_lookup_tables(spark, data_dir)
    )


def latest_transaction_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's transactions on its latest date, in any year, with their count."""
    sales = read_table(spark, data_dir, TRANSACTIONS, SALE_COLUMNS)
    return latest_per_key(
        sales, ["parcelid"], "transactiondate", count_as="rows_on_day"
    )


def decode_property_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property record's seven code descriptions and its count of unknown codes."""
    properties = scan_table(spark, data_dir, PROPERTIES)
    decoded = decode_codes(
        properties,
        read_lookup_tables(spark, data_dir),
        count_unknown_as="unknown_codes",
    )
    return decoded.select("id", "parcelid", *LOOKUP_TABLES, "unknown_codes")


def repeated_parcel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a duplicate ``parcelid``, numbered by date within each parcel."""
    sales = read_table(spark, data_dir, TRANSACTIONS, SALE_COLUMNS[:3])
    order_by = [asc_nulls_last("transactiondate"), asc("transaction_id")]
    return find_duplicate_keys(sales, ["parcelid"], order_by).selectExpr(
        "parcelid",
        "position",
        "transaction_id",
        "transactiondate",
        "group_rows AS parcel_rows",
        "is_last",
    )


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and parcels remaining after each step of :func:`select_homes`.

    All six stages are derived from per-parcel counts, so each table is scanned once and the
    intermediate results are never materialized.
    """
    sale_date = col("transactiondate")
    sale_counts = (
        read_table(spark, data_dir, TRANSACTIONS, ["parcelid", "transactiondate"])
        .groupBy("parcelid", sale_date)
        .count()
        .groupBy("parcelid")
        .agg(
            F.sum("count").alias("sales"),
            F.sum(when(sale_date.isNotNull(), col("count"))).alias("dated"),
            max_by("count", sale_date).alias("on_last_day"),
            in_year(F.max(sale_date), SALE_YEAR).alias("in_year"),
        )
    )
    properties = read_table(
        spark, data_dir, PROPERTIES, ["parcelid", "propertylandusetypeid"]
    )
    property_counts = (
        decode_codes(properties, read_lookup_tables(spark, data_dir, ["landuse"]))
        .groupBy("parcelid")
        .agg(count("*").alias("records"), count_if(is_single_family()).alias("homes"))
    )
    row_count_exprs = {
        "all": "sales",
        "usable": "if(parcelid IS NULL, 0, dated)",
        "latest": "if(parcelid IS NULL, 0, on_last_day)",
        "in_year": "if(parcelid IS NOT NULL AND in_year, on_last_day, 0)",
        "matched": "if(in_year, on_last_day * records, 0)",
        "single_family": "if(in_year, on_last_day * homes, 0)",
    }
    stage_exprs = [
        f"""named_struct(
            'stage', {stage}, 'stage_name', '{name}', 'num_rows', coalesce(sum({count_expr}), 0),
            'num_parcels', count(parcelid) FILTER (WHERE {count_expr} > 0))"""
        for stage, (name, count_expr) in enumerate(row_count_exprs.items(), 1)
    ]
    return (
        sale_counts.join(property_counts, "parcelid", "left")
        .agg(expr(f"array({', '.join(stage_exprs)}) AS stages"))
        .select(inline("stages"))
    )
