"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tastegrid.runtime.log import log
from tastegrid.runtime.scratch import materialize, scratch_scope
from tastegrid.sources.store import Store

FILES_PER_BATCH = 1_000


def process_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Call ``process_batch(df, batch_id)`` on each batch's new or changed rows, then commit.

    The batch id is part of the store commit. If the job stops before the commit, Spark replays the
    batch against the unchanged store; if it stops right after, the replay is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Materializing runs the stateful operators once, even for a skipped batch. It also
            # moves the rows to the store's session, where AQE can adapt joins to size and skew.
            batch_df = materialize(batch_df, store.spark)
            if batch_id > store.facts.get("batch", -1):
                process_batch(batch_df, batch_id)
                store.commit(batch=batch_id)
                log.info("committed batch %d to %s", batch_id, store.location)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.location}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def accumulate_totals(
    store: Store, name: str, increments: DataFrame, key: str
) -> DataFrame:
    """For each key in ``increments``, return its metrics plus the totals in the named table."""
    if name not in store:
        return increments
    stored_totals = store.read(name, matching=increments.select(key)).select(
        increments.columns
    )
    metric_cols = increments.drop(key).columns
    return (
        stored_totals.union(increments)
        .groupBy(key)
        .sum(*metric_cols)
        .toDF(key, *metric_cols)
    )
