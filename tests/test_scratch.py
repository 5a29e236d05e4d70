from pathlib import Path
from unittest.mock import Mock

import pytest

from footfall.scratch import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    temporary_scratch,
)


def session(master: str, checkpoint_dir: str | None = None) -> Mock:
    """Return a mock SparkSession, since a running session's master cannot be changed."""
    mock_spark = Mock()
    mock_spark.conf.get.return_value = checkpoint_dir
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    return mock_spark


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", "hdfs:///shared/")
    assert new_scratch_path(cluster_session, "table").startswith(
        "hdfs:///shared/footfall-"
    )
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master))


def test_local_session_creates_checkpoint_dir():
    local_session = session("local[2]")
    get_checkpoint_dir(local_session)
    (checkpoint_dir,) = local_session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_temporary_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        temp_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert temp_file.exists()
    assert not temp_file.exists()
    assert outer_df.count() == 3
