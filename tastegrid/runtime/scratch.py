"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once, or that end an iteration, are materialized there. This
truncates lineage, so losing an executor only requires recomputing its tasks in the current step.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastegrid.runtime.files import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_application_folders_lock = threading.Lock()
_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastegrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.location}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., Any]]:
    """Delete the scratch tables created inside the block when it exits.

    Yields a callable that takes ``(func, *args)`` and runs ``func`` in the outer scope, so the
    tables it creates outlive the block.
    """
    folder = ManagedFolder(spark, _get_application_folder(spark).location)
    outer_ctx = copy_context()
    token = _scoped_folder.set(folder)
    try:
        yield outer_ctx.run
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table, and read it back in ``spark`` or else its own session.

    Downstream plans can prune columns and choose join strategies from the table's actual size.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_result(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps``, and clean up intermediate tables and shuffle files.

    Spark would otherwise retain shuffle files until its next garbage collection.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark) as run_in_outer_scope:
            return run_in_outer_scope(materialize, steps())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def freeze_partitions(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a reliable checkpoint, preserving its partitioning and row order."""
    sc = frame.sparkSession.sparkContext
    folder = get_shared_folder(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return frame.checkpoint()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    with _application_folders_lock:
        parent = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _application_folders:
            _application_folders[key] = ManagedFolder(spark, parent)
            _application_folders[key].remove_on_exit()
        return _application_folders[key]
