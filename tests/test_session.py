from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest

from shelfward.session import checkpointed, run_concurrently, get_shared_folder


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(make_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn"))


def test_checkpointed_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "rows.txt"
    source.write_text("before")
    df = checkpointed(spark.read.text(str(source)))
    source.write_text("after!")
    assert df.first().value == "before"


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    failed, finished = Event(), []

    def fail():
        failed.set()
        raise ValueError("first")

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, [fail, lambda: finished.append(failed.wait(30))])
    assert finished == [True]
