"""Test that intermediate results are written to the shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from prepkit.sources import files
from prepkit.workspace import application_folder, materialize, scratch_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    application_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        application_folder(make_mock_session(master, None))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_materialize_writes_to_shared_storage(spark):
    existing_names = set(files.list_names(spark, application_folder(spark)))
    materialized_df = materialize(spark.range(5))
    assert set(files.list_names(spark, application_folder(spark))) - existing_names
    assert materialized_df.count() == 5
