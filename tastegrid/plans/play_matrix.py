"""Jobs that build, describe, update, split and export the play matrix.

A cell is the latest valid play count for a known listener and song. Its weight is the count times
alpha, the scaling factor that makes the total cell weight equal the number of unobserved pairs.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.operators.lines import (
    get_accepted_rows,
    format_play_lines,
    parse_position_lines,
    get_quarantined_lines,
)
from tastegrid.operators.lookups import join_side_lookups
from tastegrid.operators.numbering import number_rows
from tastegrid.operators.plays import (
    PAIR_KEY,
    MatrixStats,
    confidence,
    estimate_reach,
    get_latest_counts,
    get_latest_updates,
    compute_matrix_stats,
    preference,
    rebase_ids,
    scale_counts,
)
from tastegrid.operators.splits import TRAIN_FOLD, assign_holdout_folds
from tastegrid.plans.inputs import (
    TRAIN_FRACTION,
    load_history_cells,
    open_matrix,
    load_parsed_lines,
    load_weighted_history,
)
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.scratch import materialize
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store
from tastegrid.sources.stored_matrix import StoredMatrix
from tastegrid.sources.tables import Tables
from tastegrid.sources.text import write_lines


def play_matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Report the play matrix's shape, sparsity statistics and alpha."""
    tables = Tables(spark, folder)
    stats = compute_matrix_stats(
        load_history_cells(tables), tables.listeners, tables.songs
    )
    shape = (stats.listeners, stats.songs, stats.pairs)
    return create_small_dataframe(
        spark,
        [(*shape, stats.cells, stats.empty_pairs, stats.total_count, stats.alpha)],
        "listeners bigint, songs bigint, pairs bigint, cells bigint, empty_pairs bigint,"
        " total_count double, alpha double",
    )


def play_matrix_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store every cell with its weight and confidence, together with alpha and the shape."""
    cells, stats = load_weighted_history(Tables(spark, folder))
    store = Store(spark, output).put(
        cells=cells.withColumn("confidence", confidence(cells.weight))
    )
    return store.commit(alpha=stats.alpha, matrix=asdict(stats)).read("cells")


def play_matrix_from_lines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    text: str | None = None,
    shape: tuple[int, ...] = (),
) -> DataFrame:
    """Build a matrix from play-count lines whose ids are 1-based indices, as in an export.

    Reads the files at ``text`` if given, otherwise the ``play_lines`` table. ``shape`` defaults to
    the maximum listener and song ids. Each cell includes its 0-based indices and the preference and
    confidence used in training. Writes ``cells``, and sends malformed or out-of-bounds lines to
    ``quarantine`` with a rejection reason.
    """
    tables = Tables(spark, folder)
    shape = shape or (_get_max_id(tables.listeners), _get_max_id(tables.songs))
    parsed = load_parsed_lines(
        tables, "play_lines", text, partial(parse_position_lines, shape=shape)
    )
    cells = materialize(get_latest_counts(get_accepted_rows(parsed)))
    stats = MatrixStats(*shape, *cells.agg(F.count("*"), F.sum("play_count")).first())
    indexed_cells = rebase_ids(scale_counts(cells, stats.scale)).select(
        "user_index",
        "song_index",
        "play_count",
        "weight",
        preference(F.col("play_count")).alias("preference"),
        confidence(F.col("weight")).alias("confidence"),
    )
    store = Store(spark, output).put(
        cells=indexed_cells, quarantine=get_quarantined_lines(parsed)
    )
    return store.commit(alpha=stats.alpha, matrix=asdict(stats)).read("cells")


def play_matrix_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored matrix and report each cell's change from the history.

    The first run stores the history, and later runs apply changes to the history and id tables.
    Each merge is a single commit and a no-op merge commits nothing, so the job is idempotent and
    safe to interrupt.
    """
    matrix = merge_feed(Tables(spark, folder), Store(spark, output))
    cells = scale_counts(matrix.cells, matrix.stats.scale)
    outcome = (
        F.when(F.col("old_count").isNull(), "inserted")
        .when(F.col("old_count") == F.col("play_count"), "unchanged")
        .otherwise("updated")
    )
    return cells.withColumnRenamed("history_count", "old_count").select(
        *PAIR_KEY, "play_count", "weight", "old_count", outcome.alias("outcome")
    )


def merge_feed(tables: Tables, store: Store) -> StoredMatrix:
    """Update the matrix in ``store`` from ``play_counts`` and ``play_updates``."""
    matrix = open_matrix(tables, store)
    if (
        matrix.merge(get_latest_updates(tables.read("play_updates")), is_small=False)
        is not None
    ):
        store.commit()
    return matrix


def play_matrix_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Map ids to matrix indices and export the cells as sorted tab-separated text.

    External tools read this output, so it consists of three plain folders: ``lines``, with 1-based
    indices, and the Parquet id maps ``listeners`` and ``songs``, with 0-based indices. Each run
    writes to a new subfolder and, once complete, commits its path as the ``export`` metadata key.
    """
    tables = Tables(spark, folder)
    store = Store(spark, output)
    export_path = f"{store.location}/{store.new_folder('export')}"

    def write_id_map(ids: DataFrame, index_col: str, name: str) -> DataFrame:
        id_map = number_rows(ids, ids.columns, index_col)
        id_map.write.parquet(f"{export_path}/{name}")
        return spark.read.schema(id_map.schema).parquet(f"{export_path}/{name}")

    cells, listeners, songs = run_concurrently(
        spark,
        [
            partial(materialize, load_history_cells(tables)),
            partial(write_id_map, tables.listeners, "user_index", "listeners"),
            partial(write_id_map, tables.songs, "song_index", "songs"),
        ],
    )
    indexed_cells = join_side_lookups(cells, listeners, songs, "inner")
    indexed_cells = indexed_cells.select(
        *PAIR_KEY, "user_index", "song_index", "play_count"
    )
    numbered = number_rows(
        indexed_cells, ["user_index", "song_index"], "line_number", first=1
    )
    write_lines(format_play_lines(numbered), f"{export_path}/lines")
    store.commit(export=export_path)
    return numbered


def holdout_split(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the weighted cells into ``train`` and ``validation`` sets of exact sizes.

    The split depends only on the seed and the cells, not on row order or file layout.
    """
    cells, stats = load_weighted_history(Tables(spark, folder))
    cells_with_folds = assign_holdout_folds(
        cells.drop("play_count"), stats.cells, train_fraction, seed
    )
    store = put_split(Store(spark, output), cells_with_folds).commit(
        alpha=stats.alpha, seed=seed
    )
    train = store.read("train").withColumn("split", F.lit("train"))
    return train.union(
        store.read("validation").withColumn("split", F.lit("validation"))
    )


def put_split(store: Store, cells_with_folds: DataFrame) -> Store:
    """Write the output of ``assign_holdout_folds`` to the ``train`` and ``validation`` tables."""
    is_train = F.col("fold") == TRAIN_FOLD
    return store.put(
        train=cells_with_folds.where(is_train).drop("fold"),
        validation=cells_with_folds.where(~is_train).drop("fold"),
    )


def approx_song_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each song's distinct listeners over history and feed, in fixed memory per song."""
    tables = Tables(spark, folder)
    history = tables.read("play_counts")
    feed = tables.read("play_updates")
    return estimate_reach(history.unionByName(feed, allowMissingColumns=True))


def _get_max_id(ids: DataFrame) -> int:
    return ids.agg(F.max(ids[0])).first()[0] or 0
