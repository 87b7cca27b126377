"""Test partitioned JDBC reads against the embedded Derby database that ships with Spark."""

import pytest
from pyspark.sql.functions import spark_partition_id

from prepkit.sources.catalog import read_table
from prepkit.sources.jdbc import Database, read_jdbc
from prepkit.workspace import settings
from tests.datasets import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows

KEYS = [None, None, -(2**63), *range(0, 800, 2), *[900] * 20, 2**63 - 1]


@pytest.fixture(scope="module")
def stored(table):
    rows = [
        (key, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)]) for i, key in enumerate(KEYS)
    ]
    return table([*rows, (1, None)], "id bigint, note string")


@pytest.fixture(scope="module")
def database(spark, stored, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    stored.write.jdbc("jdbc:derby:memory:notes;create=true", "notes")
    return Database("jdbc:derby:memory:notes")


@pytest.mark.parametrize(
    "split", [{}, {"split_by": "id", "connections": 1}, {"split_by": "id"}]
)
def test_reads_every_row_exactly_once_unmodified(spark, database, stored, split):
    assert collect_sorted_rows(
        read_jdbc(spark, database, table="notes", **split)
    ) == collect_sorted_rows(stored)


def test_outlier_keys_do_not_skew_partitions(spark, database):
    df = read_jdbc(spark, database, table="notes", split_by="id", connections=4)
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_partitions_by_first_integer_column_by_default(spark, database):
    assert read_jdbc(spark, database, table="notes").rdd.getNumPartitions() == 8


def test_duplicate_keys_are_not_treated_as_sequential_ids(spark, database):
    keys_df = spark.range(1_000).selectExpr("if(id < 999, id % 20, 1500) AS k")
    keys_df.write.jdbc(database.url, "repeats")
    df = read_jdbc(spark, database, table="repeats", connections=4)
    assert (
        max(row[1] for row in df.groupBy(spark_partition_id()).count().collect()) <= 350
    )


@pytest.mark.parametrize(
    ("condition", "rows"), [("BETWEEN 0 AND 9", 6), ("= 3", 0), ("= 900", 20)]
)
def test_query_supports_partitioned_read(spark, database, condition, rows):
    query = f'SELECT "id" FROM notes WHERE "id" {condition};'
    assert read_jdbc(spark, database, query=query, split_by="id").count() == rows


def test_table_and_query_are_mutually_exclusive(spark, database):
    with pytest.raises(ValueError, match="either a table or a query"):
        read_jdbc(spark, database, table="notes", query="SELECT 1")


def test_credentials_load_from_settings_and_are_hidden_in_repr(spark):
    # The URL and credentials are dummy values; this test never opens a connection.
    options = {
        "url": "jdbc:mysql://db.invalid/shop",
        "user": "reader",
        "password": "made-up",
    }
    with settings(
        spark,
        {f"spark.prepkit.jdbc.shop.{key}": value for key, value in options.items()},
    ):
        shop_db = Database.from_settings(spark, "shop")
    assert {"url": shop_db.url, **shop_db.properties} == options
    assert "made-up" not in repr(shop_db)
    assert shop_db.quote("id") == "`id`"
    with pytest.raises(ValueError, match="spark.prepkit.jdbc.shop.url"):
        Database.from_settings(spark, "shop")
