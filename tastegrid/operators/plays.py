"""Transform play-count reports into the cells of the confidence-weighted play matrix."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.numbers import is_finite, is_positive
from tastegrid.operators.lookups import HotKeys, join_side_lookups

PAIR_KEY = ["user_id", "song_id"]


@dataclass(frozen=True)
class MatrixStats:
    """The play matrix's declared shape, number of observed cells and total play count."""

    listeners: int
    songs: int
    cells: int
    total_count: float

    @property
    def pairs(self) -> int:
        return self.listeners * self.songs

    @property
    def empty_pairs(self) -> int:
        return self.pairs - self.cells

    @property
    def alpha(self) -> float | None:
        """The scaling factor that makes the total cell weight equal the number of empty pairs."""
        return self.empty_pairs / self.total_count if self.cells else None

    @property
    def scale(self) -> float:
        """The weight of one play: alpha, or 0 for a matrix without cells."""
        return self.alpha or 0.0


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with non-null ids and a finite, positive ``play_count``."""
    has_ids = F.col("user_id").isNotNull() & F.col("song_id").isNotNull()
    return reports.where(has_ids & is_positive(F.col("play_count")))


def filter_known_ids(
    cells: DataFrame, listeners: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return the cells whose listener and song both belong to the matrix."""
    return join_side_lookups(cells, listeners, songs, "left_semi").select(cells.columns)


def flag_known_ids(
    df: DataFrame,
    listeners: DataFrame,
    songs: DataFrame,
    has_duplicates: bool = False,
    hot_keys: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Add the boolean columns ``known_user`` and ``known_song``.

    Set ``has_duplicates`` if a user-song pair can occur an unbounded number of times.
    """
    flagged_users = listeners.withColumn("known_user", F.lit(True))
    flagged_songs = songs.withColumn("known_song", F.lit(True))
    flagged = join_side_lookups(
        df, flagged_users, flagged_songs, "left", has_duplicates, hot_keys
    )
    return flagged.fillna(False, ["known_user", "known_song"])


def get_latest_counts(reports: DataFrame) -> DataFrame:
    """Return each pair's latest valid count by ``line_id``. Counts are overwritten, not summed."""
    latest = F.max_by("play_count", "line_id").alias("play_count")
    return filter_valid_reports(reports).groupBy(PAIR_KEY).agg(latest)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each pair's latest valid update by ``played_at`` (nulls first), then ``update_id``.

    Duplicate or out-of-order delivery does not affect the result. Supports streaming DataFrames.
    """
    latest = F.max(F.struct("played_at", "update_id", "play_count")).alias("latest")
    return (
        filter_valid_reports(updates)
        .groupBy(PAIR_KEY)
        .agg(latest)
        .select(*PAIR_KEY, "latest.play_count", "latest.update_id", "latest.played_at")
    )


def upsert_cells(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``history``, overwriting ``play_count`` for matching pairs."""
    older, newer = (
        cells.select(*PAIR_KEY, "play_count", F.lit(priority).alias("line_id"))
        for priority, cells in enumerate([history, updates])
    )
    return get_latest_counts(older.union(newer))


def rebase_ids(cells: DataFrame, first_id: int = 1) -> DataFrame:
    """Add zero-based ``user_index`` and ``song_index`` columns for ids starting at ``first_id``."""

    def to_index(col_name: str) -> Column:
        error_message = F.format_string(
            f"{col_name} %d lies below {first_id}", col_name
        )
        index = F.col(col_name) - first_id
        return F.when(index < 0, F.raise_error(error_message)).otherwise(index)

    return cells.withColumns(
        {"user_index": to_index("user_id"), "song_index": to_index("song_id")}
    )


def get_heard_pairs(reports: DataFrame) -> DataFrame:
    """Return the distinct user-song pairs with at least one valid report."""
    return filter_valid_reports(reports).select(PAIR_KEY).distinct()


def compute_matrix_stats(
    cells: DataFrame, listeners: DataFrame, songs: DataFrame
) -> MatrixStats:
    """Count listeners, songs and cells and sum ``play_count`` in a single job."""
    counts = (
        cells.selectExpr("0 AS listener", "0 AS song", "1 AS cell", "play_count")
        .union(listeners.selectExpr("1", "0", "0", "0D"))
        .union(songs.selectExpr("0", "1", "0", "0D"))
    )
    totals = counts.select(
        [F.coalesce(F.sum(name), F.lit(0)) for name in counts.columns]
    )
    return MatrixStats(*totals.first())


def scale_counts(cells: DataFrame, alpha: float) -> DataFrame:
    """Add a ``weight`` column equal to ``play_count * alpha``."""
    return cells.withColumn("weight", F.col("play_count") * alpha)


def preference(play_count: Column) -> Column:
    """Return the model's binary target: 1 if the pair was played, otherwise 0."""
    return F.when(is_positive(play_count), 1.0).otherwise(0.0)


def confidence(weight: Column) -> Column:
    """Return the confidence in a pair's preference: ``1 + weight``, so 1 for an empty pair."""
    return 1.0 + weight


def audit_reports(
    reports: DataFrame, listeners: DataFrame, songs: DataFrame
) -> DataFrame:
    """Summarise all reports by outcome: row count, distinct id counts and first line id.

    Reports are pre-aggregated by pair, so a heavily duplicated pair collapses to a single row.
    """
    count = F.col("play_count")
    validation_error = (
        F.when(
            F.col("user_id").isNull() | F.col("song_id").isNull() | count.isNull(),
            "null_field",
        )
        .when(~is_finite(count), "not_finite")
        .when(count <= 0, "not_positive")
    )
    pair_stats = reports.groupBy(*PAIR_KEY, validation_error.alias("flaw")).agg(
        F.count("*").alias("rows"),
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
    )
    reject_reason = (
        F.when(F.col("flaw") == "null_field", F.col("flaw"))
        .when(~F.col("known_user"), "unknown_user")
        .when(~F.col("known_song"), "unknown_song")
        .otherwise(F.col("flaw"))
    )

    def build_outcome(outcome: Column, row_count: Column, line_col: str) -> Column:
        return F.struct(
            outcome.alias("outcome"),
            row_count.alias("rows"),
            F.col(line_col).alias("line_id"),
        )

    rejected = F.array(build_outcome(reject_reason, F.col("rows"), "first"))
    valid = F.array(
        build_outcome(F.lit("kept"), F.lit(1).cast("bigint"), "last"),
        build_outcome(F.lit("replaced"), F.col("rows") - 1, "first"),
    )
    return (
        flag_known_ids(pair_stats, listeners, songs)
        .select(
            *PAIR_KEY,
            F.inline(F.when(reject_reason.isNull(), valid).otherwise(rejected)),
        )
        .where(F.col("rows") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("song_id").alias("songs"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def estimate_reach(reports: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """Return each song's valid report count and a HyperLogLog++ estimate of distinct listeners."""
    return (
        filter_valid_reports(reports)
        .groupBy("song_id")
        .agg(
            F.count("*").alias("reports"),
            F.approx_count_distinct("user_id", relative_error).alias("reach"),
        )
    )
