import sys
from unittest.mock import Mock

from shelfward.llm import runtime
from shelfward.llm.runtime import workspace
from shelfward.session import SHUFFLE_CLEANUP_SETTING


def test_workspace_leaves_library_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    with workspace(spark):
        assert spark.conf.getAll == original_conf


def test_overlapping_workspaces_restore_config_after_last_exit(spark, spark_settings):
    spark_settings({SHUFFLE_CLEANUP_SETTING: "false"})
    first, second = workspace(spark), workspace(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_garbage_collection_is_throttled_to_max_time_share(monkeypatch):
    clock, session = Mock(return_value=0), Mock()
    mock_gc = session._jvm.java.lang.System.gc
    mock_gc.side_effect = lambda: clock.configure_mock(return_value=clock() + 2)
    monkeypatch.setattr(runtime, "monotonic", clock)
    collector = runtime._ThrottledGarbageCollector(max_share=0.25)
    call_counts = []
    for second in (0, 3, 7, 8, 15, 16):
        clock.return_value = second
        collector.sweep(session)
        call_counts.append(mock_gc.call_count)
    assert call_counts == [1, 1, 1, 2, 2, 3]


def test_native_heap_is_trimmed_after_garbage_collection(spark):
    assert runtime._trim_native_heap in runtime._sweeper._further
    reports = []
    runtime._ThrottledGarbageCollector(
        lambda session: reports.append(runtime._trim_native_heap(session))
    ).sweep(spark)
    (report,) = reports
    assert sys.platform != "linux" or "Trim native heap" in report
