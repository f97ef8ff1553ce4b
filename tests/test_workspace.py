import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from termlake.workspace import (
    run_concurrently,
    save_scratch,
    scratch_scope,
    get_shared_folder,
)


def make_session_stub(master: str, checkpoint_dir: str | None):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_session_stub("yarn", "hdfs://cluster/shared/"))
        == "hdfs://cluster/shared/termlake"
    )


def test_warns_when_cluster_uses_local_checkpoint_dir(caplog):
    get_shared_folder(make_session_stub("yarn", "file:///scratch"))
    assert "every machine" in caplog.text


def test_shared_folder_has_default_only_in_local_mode(spark):
    assert get_shared_folder(spark) == get_shared_folder(spark)
    assert Path(get_shared_folder(spark).removeprefix("file:")).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub("yarn", None))


def test_scratch_data_is_read_from_shared_folder_until_discarded(spark):
    scratch = save_scratch(spark.range(5), total="sum(id)")
    assert (scratch.count, scratch.figures) == (5, {"total": 10})
    assert (
        scratch.folder.path.startswith(get_shared_folder(spark))
        and scratch.rows.inputFiles()
    )
    scratch.discard()
    assert not scratch.folder.exists()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_run_concurrently_propagates_local_properties(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: spark_context.getLocalProperty("owner"), lambda: 2
        ) == ["nightly", 2]
    finally:
        spark_context.setLocalProperty("owner", None)


def test_scratch_scope_cleans_up_only_data_created_within_scope(spark):
    outer_scratch = save_scratch(spark.range(1))
    with pytest.raises(InterruptedError), scratch_scope():
        scoped_outputs = run_concurrently(
            spark, *[lambda: save_scratch(outer_scratch.rows)] * 2
        )
        raise InterruptedError
    assert outer_scratch.folder.exists() and not any(
        scratch.folder.exists() for scratch in scoped_outputs
    )
