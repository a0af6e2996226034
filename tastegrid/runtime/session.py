"""Build a Spark session with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins salt their own hot keys; adaptive query execution handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late rows are never dropped, so streaming state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A row may hold thousands of values, so the default batch sizes would use too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Tasks exchange large Arrow batches with Python, which can stall a loopback TCP connection.
    "spark.python.unix.domain.socket.enabled": "true",
    # Iterative jobs reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and isolation makes every compilation request classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tastegrid", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the recommended ones."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged).getOrCreate()
