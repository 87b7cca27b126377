"""Source table schemas, with batch and streaming readers.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from prepkit.operators.missing import normalize_missing
from prepkit.sources import files

PROPERTIES = "properties_2017"
TRANSACTIONS = "predictions_2017"
CUSTOMERS = "mall_customers"
FLOWERS = "flowers"
CITY_ZIPS = "city_zips"

BROADCAST_FILE_BYTES = 2 * 1024**2
BATCH_BYTES_SETTING = "spark.prepkit.stream.batchBytes"
MICRO_BATCH_BYTES = 256 * 1024**3

# Column names and types of each table, in schema order.
SCHEMAS: dict[str, dict[str, str]] = {
    PROPERTIES: {
        "id": "bigint",
        "parcelid": "bigint",
        "airconditioningtypeid": "bigint",
        "architecturalstyletypeid": "bigint",
        "basementsqft": "double",
        "bathroomcnt": "double",
        "bedroomcnt": "double",
        "buildingclasstypeid": "bigint",
        "buildingqualitytypeid": "double",
        "calculatedbathnbr": "double",
        "calculatedfinishedsquarefeet": "double",
        "finishedsquarefeet12": "double",
        "fips": "double",
        "fullbathcnt": "double",
        "garagecarcnt": "double",
        "garagetotalsqft": "double",
        "heatingorsystemtypeid": "bigint",
        "latitude": "double",
        "longitude": "double",
        "lotsizesquarefeet": "double",
        "poolcnt": "double",
        "propertycountylandusecode": "string",
        "propertylandusetypeid": "bigint",
        "propertyzoningdesc": "string",
        "rawcensustractandblock": "double",
        "regionidcity": "double",
        "regionidcounty": "double",
        "regionidzip": "double",
        "roomcnt": "double",
        "storytypeid": "bigint",
        "typeconstructiontypeid": "bigint",
        "unitcnt": "double",
        "yearbuilt": "double",
        "structuretaxvaluedollarcnt": "double",
        "taxvaluedollarcnt": "double",
        "assessmentyear": "double",
        "landtaxvaluedollarcnt": "double",
        "taxamount": "double",
        "censustractandblock": "double",
    },
    TRANSACTIONS: {
        "transaction_id": "bigint",
        "parcelid": "bigint",
        "logerror": "double",
        "transactiondate": "date",
        "loaded_at": "timestamp_ntz",
    },
    CUSTOMERS: {
        "customer_id": "bigint",
        "gender": "string",
        "segment": "string",
        "age": "int",
        "income": "double",
        "spend_score": "int",
        "referrer": "string",
    },
    FLOWERS: {
        "flower_id": "bigint",
        "sepal_length": "double",
        "sepal_width": "double",
        "petal_length": "double",
        "petal_width": "double",
        "species": "string",
    },
    CITY_ZIPS: {"city": "string", **{f"zip_{i}": "double" for i in range(1, 9)}},
    "airconditioningtype": {
        "airconditioningtypeid": "bigint",
        "airconditioningdesc": "string",
    },
    "architecturalstyletype": {
        "architecturalstyletypeid": "bigint",
        "architecturalstyledesc": "string",
    },
    "buildingclasstype": {
        "buildingclasstypeid": "bigint",
        "buildingclassdesc": "string",
    },
    "heatingorsystemtype": {
        "heatingorsystemtypeid": "bigint",
        "heatingorsystemdesc": "string",
    },
    "propertylandusetype": {
        "propertylandusetypeid": "bigint",
        "propertylandusedesc": "string",
    },
    "storytype": {"storytypeid": "bigint", "storydesc": "string"},
    "typeconstructiontype": {
        "typeconstructiontypeid": "bigint",
        "typeconstructiondesc": "string",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Return a short hash of the tables' sizes and modification times, for change detection."""
    paths = [table_path(data_dir, name) for name in names]
    file_stats = [
        (files.size_in_bytes(spark, path), files.modified_at(spark, path))
        for path in paths
    ]
    return hashlib.sha256(repr(file_stats).encode()).hexdigest()[:16]


def scan_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table, or selected columns, as stored. Safe for operators, which all handle NaN."""
    return spark.read.schema(_get_table_ddl(name, columns)).parquet(
        table_path(data_dir, name)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`scan_table`, but convert NaN to null, for values used or returned directly."""
    return normalize_missing(scan_table(spark, data_dir, name, columns))


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table, with a broadcast hint if it is small on disk; otherwise joins shuffle it."""
    lookup_df = read_table(spark, data_dir, name)
    is_small = (
        files.size_in_bytes(spark, table_path(data_dir, name)) <= BROADCAST_FILE_BYTES
    )
    return broadcast(lookup_df) if is_small else lookup_df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table as a file stream, converting NaN to null.

    Each micro-batch is capped at ``spark.prepkit.stream.batchBytes`` but includes at least one file.
    """
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(MICRO_BATCH_BYTES))
    reader = spark.readStream.schema(_get_table_ddl(name, columns))
    # The default maxFileAge skips files a week older than the newest, which can miss restored files.
    reader = reader.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)
    # The file source rejects a single-file path, but accepts a glob that matches one.
    return normalize_missing(reader.parquet(table_path(data_dir, "{" + name + "}")))


def _get_table_ddl(name: str, columns: Sequence[str] | None) -> str:
    return to_ddl(
        {column: SCHEMAS[name][column] for column in columns or SCHEMAS[name]}
    )
