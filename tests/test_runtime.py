"""Tests for intermediate result storage, concurrent execution and the README."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from tidegust.queries import all_queries
from tidegust.runtime import (
    materialize,
    resolve_output_dir,
    get_shared_dir,
    run_concurrently,
)

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


def mock_session(master, conf_value=None, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = conf_value
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    return session


def test_cluster_session_uses_configured_shared_dir():
    session = mock_session("yarn", "hdfs:///scratch/")
    assert resolve_output_dir(session).startswith("hdfs:///scratch/tidegust-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")

    initialized_session = mock_session(
        "yarn", "hdfs:///scratch", "hdfs://namenode/scratch/1234"
    )
    assert get_shared_dir(initialized_session) == "hdfs:///scratch"
    initialized_session.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_dir(mock_session("local[2]"))).parent == tmp_path
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session("yarn"))


def test_materialize_writes_reliable_checkpoint(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    df = materialize(spark.range(10))
    assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    assert df.count() == 10


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(2).count, lambda: 1 / 0])


def test_readme_lists_every_query():
    assert [name for name in all_queries() if f"`{name}`" not in README] == []


def test_readme_example_runs(spark, sample_dir, tmp_path):
    namespace = {"spark": spark, "data": sample_dir, "output": tmp_path}
    exec(re.search("```python(.*?)```", README, re.DOTALL)[1], namespace)
    assert namespace["report"].ingested == namespace["events"].read().count() > 0
