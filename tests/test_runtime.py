"""Tests for scratch storage, concurrent jobs and repartitioning."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from pulsemart.runtime import filesystem
from pulsemart.runtime.frames import repartition_across_cores
from pulsemart.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    release,
    create_scratch_folder,
    scratch_scope,
)
from pulsemart.runtime.threads import map_concurrently


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        create_scratch_folder(cluster_session, "rows")


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_path = create_scratch_folder(spark, "outside")
    with scratch_scope(spark):
        scoped_paths = map_concurrently(
            spark, lambda label: create_scratch_folder(spark, label), "ab"
        )
        assert all(filesystem.exists(spark, path) for path in scoped_paths)
    assert not any(filesystem.exists(spark, path) for path in scoped_paths)
    assert filesystem.exists(spark, unscoped_path)


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(spark.range(3, numPartitions=1)))
        return intermediate_dfs[0]

    result_df = materialize_with_cleanup(spark, build, "result")
    assert result_df.count() == 3
    release(result_df)
    assert not any(
        filesystem.exists(spark, df.inputFiles()[0])
        for df in (*intermediate_dfs, result_df)
    )

    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(tmp_path / "theirs")))


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


@pytest.mark.parametrize("rows", [10, 10**12])
def test_tiny_and_large_inputs_are_not_repartitioned(spark, rows):
    df = spark.range(rows)
    assert repartition_across_cores(df, "id") is df
