from unittest.mock import MagicMock

import pytest

from porchlight.sources.batches import BatchDataset
from porchlight.sources.buckets import split_location
from porchlight.sources.workspace import (
    as_written_table,
    new_temp_path,
    get_shared_folder,
)
from tests.helpers import column, stopping_at


def make_stub_session(master, checkpoint_dir=None):
    session = MagicMock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))


@pytest.mark.parametrize(
    "master, setting", [("yarn", "hdfs:///shared"), ("local[2]", None)]
)
def test_checkpoint_dir_is_set_to_shared_folder(master, setting):
    session = make_stub_session(master, setting)
    folder = get_shared_folder(session)
    assert folder == (setting or folder)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert new_temp_path(spark, "rows") != new_temp_path(spark, "rows")
    files = as_written_table(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_only_committed_batches_are_read(spark, tmp_path):
    dataset = BatchDataset(spark, str(tmp_path / "state"))
    with pytest.raises(FileNotFoundError):
        dataset.read()
    dataset.add(spark.range(0, 2), "first")
    with stopping_at("state"):
        dataset.add(spark.range(2, 4), "second")
    assert column(dataset.read(), "id") == [0, 1]
    dataset.add(spark.range(2, 4), "second")
    dataset.add(spark.range(8, 9), "first")
    assert column(dataset.read(), "id") == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="batch name"):
        dataset.add(spark.range(1), "../elsewhere")


@pytest.mark.parametrize(
    "location, expected",
    [
        ("s3a://lake/homes/", ("s3://", "lake/homes/")),
        ("hdfs://name:8020/lake/homes", ("hdfs://name:8020/", "lake/homes")),
        ("file:/lake/a b", ("file:///", "lake/a b")),
        ("file:///lake/homes", ("file:///", "lake/homes")),
    ],
)
def test_split_location_returns_filesystem_uri_and_path(location, expected):
    assert split_location(location) == expected
