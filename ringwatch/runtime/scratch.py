"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing truncates lineage, tolerates executor loss, and gives the optimizer accurate size statistics.
Row counts and convergence metrics are observed during the write, so they need no second pass.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringwatch.runtime.files import ManagedDirectory
from ringwatch.runtime.session import is_local

_app_scratch_dirs: dict[tuple[str, str], ManagedDirectory] = {}
_app_scratch_dirs_lock = threading.Lock()
_active_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringwatch-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Allocate a directory in shared storage that persists until it is removed or the application exits."""
    with _app_scratch_dirs_lock:
        root = get_scratch_root(spark)
        app_key = (spark.sparkContext.applicationId, root)
        if app_key not in _app_scratch_dirs:
            _app_scratch_dirs[app_key] = ManagedDirectory(spark, root, "ringwatch")
            _app_scratch_dirs[app_key].remove_at_exit()
        return ManagedDirectory(spark, _app_scratch_dirs[app_key].path, prefix)


def write_observed(
    rows: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    **metrics: Column,
) -> dict[str, Any]:
    """Write ``rows`` as Parquet and return ``row_count`` and the given metrics, observed during the write."""
    observation = Observation()
    aggregates = [
        expr.alias(name)
        for name, expr in {"row_count": F.count("*"), **metrics}.items()
    ]
    rows.observe(observation, *aggregates).write.parquet(
        path, mode, list(partition_by) or None
    )
    return observation.get


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table, with its exact row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: ManagedDirectory

    def release(self) -> None:
        """Delete the table's files. No DataFrame derived from ``rows`` may be evaluated afterwards."""
        self.folder.remove()


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write ``rows`` to shared storage and read them back to truncate their lineage."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "table")
    if (scope := _active_scope.get()) is not None:
        scope.append(scratch_dir)
    observed = write_observed(rows, scratch_dir.path, **metrics)
    return MaterializedTable(
        spark.read.schema(rows.schema).parquet(scratch_dir.path),
        observed["row_count"],
        observed,
        scratch_dir,
    )


class IterationCheckpointer:
    """Checkpoint the state of an iterative algorithm. Each save releases the previous checkpoint."""

    def __init__(self) -> None:
        self._latest: MaterializedTable | None = None

    def save(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        previous, self._latest = self._latest, materialize(rows, **metrics)
        if previous:
            previous.release()
        return self._latest


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release every table materialized inside the block on exit. Jobs must write their results before then."""
    scratch_dirs: list[ManagedDirectory] = []
    token = _active_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()
