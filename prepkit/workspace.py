"""Session helpers and storage of intermediate results in the shared checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 6
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session config within a ``with`` block and restore it on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def application_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="prepkit-"))
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for results that later applications can reuse.

    If ``spark.checkpoint.dir`` is unset, only the current application can reuse them.
    """
    return spark.conf.get(CHECKPOINT_SETTING, None) or application_folder(spark)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so that it is computed once and survives executor loss."""
    application_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet to a directory named after ``label``.

    Downstream steps benefit from column pruning, and Spark has size statistics for join planning.
    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, func: Callable, inputs: Iterable) -> list:
    """Apply ``func`` to the inputs concurrently, so that small Spark jobs keep the cluster busy."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in inputs
        ]
    return [future.result() for future in futures]


def with_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Return ``df`` bound to a copy of its session with case-sensitive column resolution."""
    spark = df.sparkSession
    view_name = f"prepkit_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    current_conf = spark.conf.getAll
    for key, value in {**current_conf, "spark.sql.caseSensitive": "true"}.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def local_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
