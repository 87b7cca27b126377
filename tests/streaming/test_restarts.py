"""Test that streaming results match batch results regardless of batching, restarts and replays."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from prepkit.sources.catalog import (
    FLOWERS,
    PROPERTIES,
    TRANSACTIONS,
    table_path,
)
from prepkit.streaming import transactions
from prepkit.streaming.flowers import cluster_assignment_job, stream_assign_clusters
from tests.clustering import assert_good_clustering, squared_distances
from tests.datasets import write_table
from tests.support import assert_same_table, run_sql, read_source_pandas, to_pandas


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def withhold(awkward_dir, tmp_path):
    """Return a function that copies all source tables except the named one.

    The function returns the new data directory and the excluded table's parts as Arrow tables.
    """

    def copy_tables_except(name):
        data_dir = tmp_path / "data"
        shutil.copytree(
            awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        files = sorted(Path(table_path(awkward_dir, name)).iterdir())
        return str(data_dir), [pq.read_table(file) for file in files]

    return copy_tables_except


def delete_last_commit(state_dir: str, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(state_dir, "checkpoint", "commits", name).unlink()


def test_restart_does_not_duplicate_alerts_or_refit_fences(
    spark, awkward_dir, withhold, state_dir
):
    data_dir, parts = withhold(TRANSACTIONS)
    all_sales = pq.read_table(table_path(awkward_dir, TRANSACTIONS))
    history = all_sales.filter(pc.year(pc.field("transactiondate")) < 2017)
    for part_index, part in enumerate([history, parts[0]]):
        write_table(part, data_dir, TRANSACTIONS, part_index)
    transactions.outlier_alert_job(spark, data_dir, state_dir).catch_up()
    delete_last_commit(state_dir, 0)

    inflated_history = history.set_column(0, "transaction_id", pc.negate(history[0]))
    inflated_history = inflated_history.set_column(
        2, "logerror", pc.multiply(history[2], 100)
    )
    for part_index, part in enumerate([inflated_history, all_sales], 2):
        write_table(part, data_dir, TRANSACTIONS, part_index)
    alerts_df = transactions.outlier_alert_job(spark, data_dir, state_dir).catch_up()
    assert_same_table(alerts_df, run_sql(awkward_dir, "FROM $stream_outlier_alerts"))


def test_restart_scores_new_flowers_with_initial_model(spark, withhold, state_dir):
    data_dir, parts = withhold(FLOWERS)
    write_table(parts[0], data_dir, FLOWERS, 0)
    initial = to_pandas(
        cluster_assignment_job(spark, data_dir, state_dir).catch_up(), "flower_id"
    )
    delete_last_commit(state_dir, 0)
    write_table(parts[1], data_dir, FLOWERS, 1)
    job = cluster_assignment_job(spark, data_dir, state_dir)
    query = job.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    actual = to_pandas(job.read(), "flower_id")
    source = read_source_pandas(data_dir, FLOWERS).set_index("flower_id").sort_index()
    points = source[["sepal_length", "petal_width"]].dropna()
    assert actual.index.equals(source.index)
    assert actual.dropna(how="all").index.equals(points.index)
    centroids = np.unique(actual.dropna().filter(like="centroid_"), axis=0)
    assert_good_clustering(
        points.loc[initial.dropna().index], initial.cluster.dropna(), centroids
    )
    distances = squared_distances(points.to_numpy(), centroids)
    np.testing.assert_array_equal(actual.cluster.dropna(), distances.argmin(axis=1))
    np.testing.assert_allclose(actual.distance.dropna() ** 2, distances.min(axis=1))


def test_cluster_stream_handles_empty_input(spark, empty_dir):
    assert stream_assign_clusters(spark, empty_dir).collect() == []
