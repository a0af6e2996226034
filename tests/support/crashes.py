"""Fault injection helpers that simulate crashes around commits and executor loss."""

import threading
from collections.abc import Callable
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

from tastegrid.sources.store import Store


class Crash(Exception):
    """Raised to simulate a killed process."""


def crash_at_commit(commit_number: int) -> AbstractContextManager:
    """Raise instead of performing a job's nth commit (1-based), after its tables are written."""
    calls = count(1)
    return _patch_failing_commit(
        lambda metadata: next(calls) == commit_number, after=False
    )


def crash_at_batch(batch_id: int, after: bool) -> AbstractContextManager:
    """Raise just before or ``after`` a batch's store commit, before Spark marks it complete."""
    return _patch_failing_commit(
        lambda metadata: metadata.get("batch") == batch_id, after
    )


def _patch_failing_commit(
    should_fail: Callable[[dict], bool], after: bool
) -> AbstractContextManager:
    original_commit = Store.commit

    def failing_commit(store: Store, **metadata) -> Store:
        if not should_fail(metadata):
            return original_commit(store, **metadata)
        if after:
            original_commit(store, **metadata)
        raise Crash

    return patch.object(Store, "commit", failing_commit)


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by unregistering all shuffle output at increasing intervals."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        interval = 0.05
        while not stop_event.wait(interval):
            interval *= 1.15
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
