"""Tests for shared scratch storage and parallel execution."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ringwatch.runtime import files
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_scratch_root,
)


def make_session_stub(master: str):
    """Return a minimal SparkSession stub with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_under_scratch_root_and_truncates_lineage(spark):
    table = materialize(spark.range(10).filter("id > 3"), total=F.sum("id"))
    assert (table.count, table.metrics["total"]) == (6, 39)
    assert table.folder.path.startswith(get_scratch_root(spark).rstrip("/"))
    assert all(table.folder.name in path for path in table.rows.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session_stub(master))


def test_local_session_reuses_its_scratch_root():
    session = make_session_stub("local[2]")
    assert get_scratch_root(session) == get_scratch_root(session)


def test_scratch_scope_deletes_only_tables_created_by_its_threads(spark):
    unscoped_table = materialize(spark.range(3))
    with scratch_scope():
        (scoped_table,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
        assert files.exists(spark, scoped_table.folder.path)
    assert not files.exists(spark, scoped_table.folder.path)
    assert unscoped_table.rows.count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first = checkpointer.save(spark.range(3))
    second = checkpointer.save(first.rows.filter("id > 0"))
    assert not files.exists(spark, first.folder.path)
    assert second.rows.count() == 2


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
