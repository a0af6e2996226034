"""Assign consecutive row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.limits import Limits
from tastegrid.runtime.scratch import freeze_partitions

# Spark pads part file numbers to five digits, so beyond this limit the names sort out of order.
_MAX_RANGES = 100_000


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], col_name: str, first: int = 0
) -> DataFrame:
    """Add the row number column ``col_name``, ordered by ``order_by`` and starting at ``first``.

    The result is sorted in that order, as are the names of any part files written from it.
    """
    partition_args = (
        [_MAX_RANGES] if Limits.of(df.sparkSession).shuffle_tasks > _MAX_RANGES else []
    )
    sorted_df = df.repartitionByRange(*partition_args, *order_by).sortWithinPartitions(
        *order_by
    )
    position = F.struct(F.spark_partition_id().alias("run"), row_index_in_partition())
    return number_runs(
        freeze_partitions(sorted_df.withColumn(col_name, position)), col_name, first
    )


def row_index_in_partition() -> Column:
    """Return a ``row`` index that is consecutive within a partition, from an arbitrary start."""
    return F.monotonically_increasing_id().alias("row")


def number_runs(stored: DataFrame, col_name: str, first: int = 0) -> DataFrame:
    """Replace the ``run, row`` struct in ``col_name`` with a global row number.

    ``stored`` must be materialized. A run is a contiguous range of rows from one partition. Runs
    are numbered in ascending order, preserving the row order within each. One offset per run is
    collected and broadcast, so the number of runs must be small, like the number of file splits.
    """
    run = F.col(col_name)["run"]
    row = F.col(col_name)["row"]
    run_stats = sorted(stored.groupBy(run).agg(F.min(row), F.count("*")).collect())
    starts = accumulate((size for *_, size in run_stats), initial=first)
    offsets = create_small_dataframe(
        stored.sparkSession,
        ((key, start - min_row) for (key, min_row, _), start in zip(run_stats, starts)),
        f"_run {stored.select(run).dtypes[0][1]}, _shift bigint",
    )
    with_offsets = stored.join(F.broadcast(offsets), run == F.col("_run"))
    return with_offsets.withColumn(col_name, row + F.col("_shift")).select(
        stored.columns
    )
