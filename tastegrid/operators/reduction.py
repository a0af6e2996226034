"""Array aggregations with a map-side combine, so that only partial results are shuffled."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import Batches, to_array, to_batch, to_matrix, rebatch
from tastegrid.kernels.sparse import SparseRows, merge_sums_across_batches, run_starts

FACTOR_SCHEMA = "id bigint, factors array<double>"

# Maximum number of arrays collected to the driver, regardless of the number of input partitions.
MAX_COLLECTED_ARRAYS = 16


def reduce_batches(
    df: DataFrame,
    zero: np.ndarray,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Reduce a DataFrame to one array shaped like ``zero``, using a two-level tree aggregation."""
    shape, size = zero.shape, zero.size

    def unpack_arrays(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return to_matrix(rows["factors"], size).reshape(rows.num_rows, *shape)

    def combine_arrays(arrays: Iterator[np.ndarray]) -> Batches:
        first = next(arrays, None)
        if first is not None:
            yield to_batch(factors=reduce(combine, arrays, first).reshape(1, size))

    def reduce_partition(batches: Batches) -> Batches:
        return combine_arrays(map(aggregate_batch, rebatch(batches)))

    def merge_partials(batches: Batches) -> Batches:
        return combine_arrays(
            array for batch in batches for array in unpack_arrays(batch)
        )

    num_reducers = min(
        MAX_COLLECTED_ARRAYS, df.sparkSession.sparkContext.defaultParallelism
    )
    collected = (
        df.mapInArrow(reduce_partition, "factors array<double>")
        .withColumn("task", F.spark_partition_id())
        .repartitionById(num_reducers, "task")
        .sortWithinPartitions("task")
        .mapInArrow(merge_partials, "factors array<double>")
        .toArrow()
    )
    return reduce(combine, unpack_arrays(collected), zero)


def sum_by_id(partial_sums: DataFrame, width: int) -> DataFrame:
    """Sum a factor table's vectors by id. Expects about one row per id from each upstream task."""

    def sum_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = to_array(batch["id"])
        starts = run_starts(ids)
        summation_matrix = SparseRows.summing(np.append(starts, len(ids)))
        return ids[starts], summation_matrix.times(to_matrix(batch["factors"], width))

    def sum_partition(batches: Batches) -> Batches:
        for ids, sums in merge_sums_across_batches(map(sum_batch, rebatch(batches))):
            yield to_batch(id=ids, factors=sums)

    return (
        partial_sums.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(sum_partition, FACTOR_SCHEMA)
    )
