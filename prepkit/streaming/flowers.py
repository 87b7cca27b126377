"""Streaming cluster assignment for flowers, using a saved k-means model."""

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators.kmeans import KMeansModel
from prepkit.plans.flowers import KEY_COLUMN, run_flower_study
from prepkit.sources.catalog import FLOWERS, read_stream
from prepkit.sources.snapshot import Snapshot
from prepkit.streaming.job import StreamJob
from prepkit.workspace import scratch_folder


def cluster_assignment_job(
    spark: SparkSession, data_dir: str, state_dir: str
) -> StreamJob:
    """Build a job that appends each new flower with its nearest centroid.

    The first run fits the model on the available data and saves it. Every run scores with the
    saved model, so the centroids never change between batches or restarts.
    """
    model_df = Snapshot(spark, f"{state_dir}/model").read_through(
        lambda: run_flower_study(spark, data_dir).fit.model.to_table(spark)
    )
    model = KMeansModel.from_table(model_df)
    assignments_df = model.assign(read_stream(spark, data_dir, FLOWERS))
    return StreamJob.appending(
        assignments_df.select(
            KEY_COLUMN, "cluster", *model.centroid_names(), "distance"
        ),
        state_dir,
    )


def stream_assign_clusters(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all available files and return each flower's cluster assignment."""
    state_dir = state_dir or scratch_folder(spark, "clusters")
    return cluster_assignment_job(spark, data_dir, state_dir).catch_up()
