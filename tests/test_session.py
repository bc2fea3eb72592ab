"""Test the shared working directory and concurrent Spark actions."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from roadflow.session import run_concurrently, new_workspace, get_shared_dir


def mock_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_workspaces_are_unique_paths_under_shared_dir(spark):
    first = new_workspace(spark, "job")
    second = new_workspace(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir") + "/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    shared_dir = get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(2).count, lambda: 1 / 0])
