"""Input loaders and default settings shared across jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.lines import parse_play_lines, parse_point_lines, infer_width
from tastegrid.operators.lookups import HotKeys, look_up
from tastegrid.operators.matrix import SparseMatrix, arrange
from tastegrid.operators.plays import (
    PAIR_KEY,
    MatrixStats,
    filter_known_ids,
    get_latest_counts,
    get_latest_updates,
    compute_matrix_stats,
    scale_counts,
)
from tastegrid.runtime.scratch import materialize
from tastegrid.sources.store import Store
from tastegrid.sources.stored_matrix import StoredMatrix
from tastegrid.sources.tables import Tables
from tastegrid.sources.text import Parser, read_lines, scan_lines

ITERATIONS = 5
PLAY_REG = 0.8
RATING_REG = 0.01
TRAIN_FRACTION = 0.8
LIST_LENGTH = 10


def load_parsed_lines(
    tables: Tables, table_name: str, text_path: str | None, parser: Parser
) -> DataFrame:
    """Parse and materialize lines from ``text_path`` if given, otherwise from ``table_name``."""
    return (
        read_lines(tables.spark, text_path, parser)
        if text_path
        else materialize(parser(tables.read(table_name)))
    )


def load_parsed_plays(tables: Tables, text_path: str | None) -> DataFrame:
    """Return all parsed play-count lines with their status, materialized for reuse."""
    parser = partial(parse_play_lines, listeners=tables.listeners, songs=tables.songs)
    return load_parsed_lines(tables, "play_lines", text_path, parser)


def load_parsed_points(
    tables: Tables, text_path: str | None, width: int
) -> tuple[DataFrame, int]:
    """Return all parsed point lines with their status, and the ``width``, inferred if it is 0."""
    if not width:
        width = infer_width(
            scan_lines(tables.spark, text_path)
            if text_path
            else tables.read("point_lines")
        )
    return (
        load_parsed_lines(
            tables, "point_lines", text_path, partial(parse_point_lines, width=width)
        ),
        width,
    )


def load_history_cells(tables: Tables) -> DataFrame:
    """Load the latest ``user_id, song_id, play_count`` cells for known ids from ``play_counts``."""
    return filter_known_ids(
        get_latest_counts(tables.read("play_counts")), tables.listeners, tables.songs
    )


def history_matrix(tables: Tables, value_expr: Column, width: int) -> SparseMatrix:
    """Build a sparse matrix of the history, applying ``value_expr`` to each ``play_count``."""
    # The matrix layout already drops unknown listeners, so not filtering them here saves a shuffle.
    play_counts = tables.read("play_counts")
    hot_keys = HotKeys(play_counts, "song_id")
    cells = look_up(
        get_latest_counts(play_counts),
        tables.songs,
        "song_id",
        "left_semi",
        hot=hot_keys,
    )
    return arrange(
        cells.withColumn("value", value_expr),
        "value",
        tables.listeners,
        tables.songs,
        width,
    )


def load_feed_cells(tables: Tables, feed_path: str | None = None) -> DataFrame:
    """Load ``user_id, song_id, play_count`` from ``play_updates``, or ``feed_path`` if given."""
    latest = get_latest_updates(tables.read("play_updates", feed_path)).select(
        *PAIR_KEY, "play_count"
    )
    return filter_known_ids(latest, tables.listeners, tables.songs)


def load_new_cells(
    tables: Tables, history: DataFrame, feed_path: str | None = None
) -> DataFrame:
    """Load feed cells for pairs absent from ``history``, and so unseen by a model trained on it."""
    return load_feed_cells(tables, feed_path).join(history, PAIR_KEY, "left_anti")


def load_weighted_history(tables: Tables) -> tuple[DataFrame, MatrixStats]:
    """Return the materialized history cells with a ``weight`` column, and the matrix statistics."""
    cells = materialize(load_history_cells(tables))
    stats = compute_matrix_stats(cells, tables.listeners, tables.songs)
    return scale_counts(cells, stats.scale), stats


def build_weight_matrix(tables: Tables, width: int) -> tuple[SparseMatrix, MatrixStats]:
    """Build the history's sparse matrix of confidence weights and return it with its statistics."""
    count_matrix = history_matrix(tables, F.col("play_count"), width)
    cells = count_matrix.cells.withColumnRenamed("value", "play_count")
    stats = compute_matrix_stats(cells, tables.listeners, tables.songs)
    return count_matrix.scaled(stats.scale), stats


def open_matrix(tables: Tables, store: Store) -> StoredMatrix:
    """Open the matrix in ``store``, initialising it from the history on first use."""
    matrix = StoredMatrix(store, tables.listeners, tables.songs)
    if matrix.open(tables.read("play_counts")):
        store.commit()
    return matrix
