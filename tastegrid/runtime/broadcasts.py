"""Broadcast variables scoped to a single pass."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession


@contextmanager
def shared_for_pass(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast ``value``, and destroy the broadcast variable when the block exits.

    All jobs that use it must finish inside the block. Broadcasts that a returned DataFrame still
    needs are instead freed by Spark's ContextCleaner once that DataFrame is garbage collected.
    """
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
