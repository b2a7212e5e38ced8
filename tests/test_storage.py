from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from warpweft.storage import (
    ScratchSpace,
    VersionedDirectory,
    persisted,
    get_checkpoint_dir,
    write_json,
)


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///checkpoints")
    assert get_checkpoint_dir(spark) == "hdfs:///checkpoints"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session(master, None))


def test_failed_write_does_not_commit_version(spark, tmp_path):
    versions = VersionedDirectory(spark, str(tmp_path))
    with versions.commit(1, "state") as committed_path:
        write_json(spark, f"{committed_path}/state.json", {})
    with pytest.raises(RuntimeError), versions.commit(2, "state") as failed_path:
        write_json(spark, f"{failed_path}/state.json", {})
        raise RuntimeError("made-up crash")
    assert versions.latest() == (1, "state", committed_path)


def test_scratch_tables_are_dropped_on_replace_and_close(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    scratch = ScratchSpace(spark, "test")
    first = scratch.replace("numbers", spark.range(3))
    second = scratch.replace("numbers", first.selectExpr("id + 1 AS id"))
    assert not get_table_dir(first).exists() and second.count() == 3
    scratch.close()
    assert not get_table_dir(second).exists()


def test_persisted_preserves_existing_cache(spark):
    df = spark.range(17).cache()
    with persisted(df):
        pass
    assert df.storageLevel.useMemory
    df.unpersist()
