"""Incremental column profiling for the stream of property records."""

from pyspark.sql import DataFrame, SparkSession

from prepkit.functions.columns import float_columns
from prepkit.operators.profile import column_moments, pool_column_moments
from prepkit.sources.catalog import PROPERTIES, read_stream
from prepkit.sources.merge_table import MergeTable
from prepkit.streaming.job import StreamJob, table_folder
from prepkit.workspace import scratch_folder

_PROFILE_SCHEMA = """
    column_name string, n bigint, num_missing bigint,
    mean double, std double, min_value double, max_value double"""


def running_profile_job(
    spark: SparkSession, data_dir: str, state_dir: str
) -> StreamJob:
    """Build a job that maintains missing counts and summary statistics, one row per float column."""
    properties_df = read_stream(spark, data_dir, PROPERTIES)
    output_dir = table_folder(state_dir)
    table = MergeTable(
        spark, output_dir, _PROFILE_SCHEMA, pool_column_moments, max_parts=1
    )
    measure_columns = float_columns(properties_df)
    return StreamJob.merging(
        properties_df,
        state_dir,
        table,
        lambda batch_df, _: column_moments(batch_df, measure_columns),
    )


def stream_running_profile(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available files and return the profile of the float columns."""
    state_dir = state_dir or scratch_folder(spark, "profile")
    return running_profile_job(spark, data_dir, state_dir).catch_up()
