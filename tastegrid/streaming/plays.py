"""Streaming jobs that incrementally update the play matrix and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.errors import weighted_squared_error, sum_or_zero
from tastegrid.operators.factors import with_scores
from tastegrid.operators.lines import (
    get_accepted_rows,
    parse_play_lines,
    get_quarantined_lines,
)
from tastegrid.operators.plays import (
    PAIR_KEY,
    filter_known_ids,
    filter_valid_reports,
    get_latest_updates,
    compute_matrix_stats,
)
from tastegrid.plans.inputs import load_history_cells
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.scratch import materialize
from tastegrid.sources.store import Store
from tastegrid.sources.stored_matrix import StoredMatrix
from tastegrid.sources.tables import Tables
from tastegrid.streaming.batches import (
    FILES_PER_BATCH,
    accumulate_totals,
    process_stream,
)

_REPORT_SCHEMA = (
    "file_name string, accepted bigint, blank bigint, malformed bigint, unknown_id bigint,"
    " not_positive bigint, total_count double"
)
_STATS_SCHEMA = "cells bigint, total_count double, empty_pairs bigint, alpha double"
_DAILY_ERRORS_SCHEMA = (
    "play_date date, updates bigint, unscored bigint, weighted_error double"
)


def stream_play_lines_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest play-count lines as they arrive and return the cumulative quality report per file.

    Appends to ``accepted`` and ``quarantine`` and upserts ``report``, all in one commit per batch.
    """
    tables = Tables(spark, folder)
    store = Store(spark, output)

    def ingest_batch(lines: DataFrame, _: int) -> None:
        parsed = materialize(parse_play_lines(lines, tables.listeners, tables.songs))
        skipped_statuses = ("blank", "malformed", "unknown_id", "not_positive")
        batch_totals = parsed.groupBy("file_name").agg(
            F.count_if(F.col("status") == "ok").alias("accepted"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in skipped_statuses
            ),
            sum_or_zero(F.col("play_count")).alias("total_count"),
        )
        store.append("accepted", get_accepted_rows(parsed))
        store.append("quarantine", get_quarantined_lines(parsed))
        store.upsert(
            "report",
            accumulate_totals(store, "report", batch_totals, "file_name"),
            ["file_name"],
        )

    process_stream(
        tables.stream("play_lines", files_per_batch), store, ingest_batch, interval
    )
    return store.read_or_empty("report", _REPORT_SCHEMA)


def stream_play_matrix(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a ``cells`` table with the latest valid feed row for each listener-song pair.

    Spark's state store tracks each pair's latest row, so a batch never reads the stored table.
    """
    tables = Tables(spark, folder)
    store = Store(spark, output)
    latest_updates = get_latest_updates(tables.stream("play_updates", files_per_batch))

    def upsert_cells(cells: DataFrame, _: int) -> None:
        store.upsert(
            "cells", filter_known_ids(cells, tables.listeners, tables.songs), PAIR_KEY
        )

    process_stream(latest_updates, store, upsert_cells, interval)
    return store.read_or_empty("cells", latest_updates.schema.toDDL())


def stream_matrix_stats(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the cell count, total and alpha of history plus feed in the ``stats`` table.

    Statistics are updated incrementally from the ``cells`` that each batch inserts or replaces.
    """
    tables = Tables(spark, folder)
    store = Store(spark, output)
    matrix = StoredMatrix(store, tables.listeners, tables.songs)

    def build_stats_df() -> DataFrame:
        stats = matrix.stats
        row = (stats.cells, stats.total_count, stats.empty_pairs, stats.alpha)
        return create_small_dataframe(spark, [row], _STATS_SCHEMA)

    def merge_updates(updates: DataFrame, _: int) -> None:
        matrix.merge(get_latest_updates(updates))
        store.put(stats=build_stats_df())

    if matrix.open(tables.read("play_counts")):
        store.put(stats=build_stats_df()).commit()
    process_stream(
        tables.stream("play_updates", files_per_batch), store, merge_updates, interval
    )
    return build_stats_df()


def stream_daily_error(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    model: str | None = None,
) -> DataFrame:
    """Track the stored model's daily weighted error on the feed, to decide when to retrain.

    Updates are deduplicated by ``update_id`` and grouped by play date, falling back to the received
    date. Alpha is computed from the history on the first run. Metrics are stored in ``days``.
    """
    tables = Tables(spark, folder, model=model)
    store = Store(spark, output)
    if "alpha" not in store.facts:
        stats = compute_matrix_stats(
            load_history_cells(tables), tables.listeners, tables.songs
        )
        store.commit(alpha=stats.scale)
    user_factors = tables.play_factors("user")
    song_factors = tables.play_factors("song")

    def update_daily_errors(updates: DataFrame, _: int) -> None:
        # The error is linear in the count, so pre-aggregate by pair and day before scoring.
        play_date = (
            F.coalesce("played_at", "received_at").cast("date").alias("play_date")
        )
        pairs = updates.groupBy(*PAIR_KEY, play_date).agg(
            F.count("*").alias("updates"), F.avg("play_count").alias("play_count")
        )
        known_pairs = filter_known_ids(pairs, tables.listeners, tables.songs)
        error = weighted_squared_error(
            F.col("play_count") * store.facts["alpha"], F.col("score")
        )
        batch_totals = (
            with_scores(known_pairs, user_factors, song_factors, tables.rank)
            .groupBy("play_date")
            .agg(
                F.sum("updates").alias("updates"),
                F.sum(F.when(F.col("has_vectors"), 0).otherwise(pairs.updates)).alias(
                    "unscored"
                ),
                F.sum(pairs.updates * error).alias("total_error"),
            )
        )
        daily_totals = accumulate_totals(store, "days", batch_totals, "play_date")
        mean_error = F.col("total_error") / F.col("updates")
        store.upsert(
            "days", daily_totals.withColumn("weighted_error", mean_error), ["play_date"]
        )

    feed = filter_valid_reports(tables.stream("play_updates", files_per_batch))
    process_stream(
        feed.dropDuplicates(["update_id"]), store, update_daily_errors, interval
    )
    return store.read_or_empty("days", _DAILY_ERRORS_SCHEMA).drop("total_error")
