"""Size limits that control partitioning and broadcasting. They never affect a job's results."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

# Maximum size of a broadcast table of ids and vectors.
BROADCAST_BYTES = "spark.tastegrid.broadcastBytes"
# Number of listeners processed by each task in a pass.
LISTENERS_PER_TASK = "spark.tastegrid.listenersPerTask"
# Number of vectors from each side per tile when neither side is broadcast.
TILE_ROWS = "spark.tastegrid.tileRows"
# Number of listeners or songs per partition of a stored table that is updated from the feed.
IDS_PER_PARTITION = "spark.tastegrid.idsPerPartition"

_DEFAULTS = {
    BROADCAST_BYTES: 128 << 20,
    LISTENERS_PER_TASK: 1_000_000,
    TILE_ROWS: 65_536,
    IDS_PER_PARTITION: 50_000,
}
_HASHED_ROW_OVERHEAD = 64
_MAX_PARTITIONS = 16_384
_MAX_TASKS_PER_CORE = 64


@dataclass(frozen=True)
class Limits:
    """The limits configured for a Spark session."""

    broadcast_bytes: int
    listeners_per_task: int
    tile_rows: int
    ids_per_partition: int
    cores: int
    shuffle_tasks: int

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        def get_setting(key: str) -> int:
            return int(spark.conf.get(key, str(_DEFAULTS[key])))

        cores = spark.sparkContext.defaultParallelism
        return cls(
            broadcast_bytes=get_setting(BROADCAST_BYTES),
            listeners_per_task=get_setting(LISTENERS_PER_TASK),
            tile_rows=get_setting(TILE_ROWS),
            ids_per_partition=get_setting(IDS_PER_PARTITION),
            cores=cores,
            shuffle_tasks=max(
                cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
            ),
        )

    def broadcast_rows(self, width: int) -> int:
        """Return how many rows of one id and ``width`` values fit within the broadcast limit."""
        return self.broadcast_bytes // (8 * (width + 1))

    def tasks(self, listeners: int, num_jobs: int = 1) -> int:
        """Return a task count that bounds task size and lets ``num_jobs`` jobs use all cores."""
        return max(
            2, pieces(self.cores, num_jobs), pieces(listeners, self.listeners_per_task)
        )

    def partitions(self, num_ids: int) -> int:
        """Return the partition count for a stored table covering ``num_ids`` listeners or songs."""
        return min(pieces(num_ids, self.ids_per_partition), _MAX_PARTITIONS)

    def tile_tasks(self, num_tiles: int) -> int:
        """Return a task count of about one per tile, capped by the maximum tasks per core."""
        return max(self.cores, min(num_tiles, _MAX_TASKS_PER_CORE * self.cores))


def is_broadcast_by_spark(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_hashed_row_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of a fixed-width row in a broadcast join's hash table."""
    return df._jdf.schema().defaultSize() + _HASHED_ROW_OVERHEAD


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a scan with only filters and column pruning, so cheap to reread."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter") and node.outputSet().subsetOf(
        node.inputSet()
    ):
        node = node.child()
    return node.children().isEmpty()


def pieces(total: int, chunk_size: int) -> int:
    """Return ``total`` divided by ``chunk_size``, rounded up, with a minimum of one."""
    return max(1, -(-total // chunk_size))
