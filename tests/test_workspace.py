"""Tests for scratch table location and cleanup."""

import time
from types import SimpleNamespace

import pytest

from tillwise import workspace
from tillwise.execution import run_concurrently
from tillwise.sources import files


def _mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///checkpoints"})
    assert workspace.get_checkpoint_root(session) == "hdfs:///checkpoints"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(_mock_cluster_session({}))


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    def write_scratch_file():
        return workspace.materialize(spark.range(3), "numbers").inputFiles()[0]

    outer_path = write_scratch_file()
    with workspace.scratch_scope(spark):
        (inner_path,) = run_concurrently(spark, write_scratch_file)
        assert files.exists(spark, inner_path)
    assert files.exists(spark, outer_path) and not files.exists(spark, inner_path)


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint, df, paths = workspace.IterationCheckpoint("numbers"), spark.range(3), []
    for _ in range(3):
        df = checkpoint.replace(df.selectExpr("id + 1 AS id"))
        paths.append(df.inputFiles()[0])
    with pytest.raises(Exception, match="broken off"):
        checkpoint.replace(df.selectExpr("bigint(raise_error('broken off')) AS id"))
    assert [files.exists(spark, path) for path in paths] == [False, False, True]
    assert sorted(row["id"] for row in df.collect()) == [3, 4, 5]


def test_materialize_with_cleanup_removes_scratch_tables_and_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    scratch_paths = []

    def list_shuffle_blocks():
        return {
            name
            for name in disk_manager.getAllBlocks().mkString(" ").split()
            if "shuffle" in name
        }

    def build_totals():
        counts_df = workspace.materialize(
            spark.range(9).groupBy("id").count(), "counts"
        )
        scratch_paths.extend(counts_df.inputFiles())
        return counts_df.groupBy("count").agg({"id": "sum"})

    initial_blocks = list_shuffle_blocks()
    totals_df = workspace.materialize_with_cleanup(spark, build_totals, "totals")
    assert scratch_paths and not any(
        files.exists(spark, path) for path in scratch_paths
    )
    assert totals_df.collect() == [(1, 36)]
    deadline = time.monotonic() + 10
    while list_shuffle_blocks() - initial_blocks and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_blocks() <= initial_blocks
