"""Parse raw text lines into typed rows with a status. Quarantined lines retain their raw text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.numbers import (
    is_finite,
    is_positive,
    parse_decimal,
    parse_decimal_list,
    parse_integer,
    strip_padding,
)
from tastegrid.functions.vectors import all_finite
from tastegrid.operators.lookups import SAMPLE_FRACTION, HotKeys
from tastegrid.operators.plays import flag_known_ids

# Statuses that need manual review. Blank lines and zero counts are skipped, not quarantined.
QUARANTINE_STATUSES = ("malformed", "unknown_id", "wrong_width", "not_numeric")

_SOURCE_COLUMNS = ["line_id", "file_name"]


def parse_play_fields(lines: DataFrame) -> DataFrame:
    """Parse ``user TAB song TAB count`` lines into ``user_id``, ``song_id`` and ``play_count``.

    The parsed values are valid only where ``flaw`` ("blank" or "malformed") is null.
    """
    split_df = lines.withColumn(
        "fields", F.split(strip_padding(F.col("line")), "\t", 4)
    )
    raw_user, raw_song, raw_count = (
        strip_padding(F.get("fields", i)) for i in range(3)
    )
    parsed_df = split_df.withColumns(
        {
            "user_id": parse_integer(raw_user),
            "song_id": parse_integer(raw_song),
            "play_count": parse_decimal(raw_count),
        }
    )
    is_valid = (
        (F.size("fields") == 3)
        & F.col("user_id").isNotNull()
        & F.col("song_id").isNotNull()
        & (is_finite(F.col("play_count")) | raw_count.rlike(r"\A(?i)nan\z"))
    )
    parse_error = (
        F.when(is_valid, None).when(raw_user == "", "blank").otherwise("malformed")
    )
    return parsed_df.withColumn("flaw", parse_error).drop("fields")


def parse_play_lines(
    lines: DataFrame, listeners: DataFrame, songs: DataFrame
) -> DataFrame:
    """Parse play-count lines and validate their ids against ``listeners`` and ``songs``.

    ``status`` is the first of blank, malformed, unknown_id, not_positive and ok that applies.
    ``user_id``, ``song_id`` and ``play_count`` are set for ok lines only.
    """
    hot_keys = HotKeys.of_sides(
        parse_play_fields(lines.sample(SAMPLE_FRACTION, seed=0)), fraction=1.0
    )
    return _with_play_status(
        flag_known_ids(parse_play_fields(lines), listeners, songs, True, hot_keys)
    )


def parse_position_lines(lines: DataFrame, shape: Sequence[int]) -> DataFrame:
    """Like ``parse_play_lines``, but validate ids as 1-based indices bounded by ``shape``."""
    bounds_checks = {
        "known_user": F.col("user_id").between(1, shape[0]),
        "known_song": F.col("song_id").between(1, shape[1]),
    }
    return _with_play_status(parse_play_fields(lines).withColumns(bounds_checks))


def infer_width(lines: DataFrame) -> int:
    """Return the most common feature count among numeric lines, or 1 if there are none.

    Ties go to the larger count. Lines with no comma or with an invalid field are ignored.
    """
    numeric_df = _with_numbers(lines).where((F.col("commas") > 0) & _is_numeric())
    width_counts = numeric_df.groupBy("commas").count()
    return (
        width_counts.agg(F.max_by("commas", F.struct("count", "commas"))).first()[0]
        or 1
    )


def parse_point_lines(lines: DataFrame, width: int) -> DataFrame:
    """Parse comma-separated lines of ``width`` features followed by a label; an empty field is 0.

    ``status`` is the first of blank, wrong_width, not_numeric and ok that applies. ``label`` and
    ``features`` are set for ok lines only.
    """
    status = (
        F.when(strip_padding(F.col("line")) == "", "blank")
        .when(F.col("commas") != width, "wrong_width")
        .when(_is_numeric(), "ok")
        .otherwise("not_numeric")
    )
    values = {
        "label": F.get("numbers", width),
        "features": F.slice("numbers", 1, width),
    }
    return _with_status(_with_numbers(lines), status, values)


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed values of ok lines, with ``line_id`` for ordering."""
    return parsed_df.where(F.col("status") == "ok").drop("status", "line")


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the quarantined lines as ``line_id, file_name, reason, line``."""
    quarantined_df = parsed_df.where(F.col("status").isin(*QUARANTINE_STATUSES))
    return quarantined_df.select(
        *_SOURCE_COLUMNS, F.col("status").alias("reason"), "line"
    )


def format_play_lines(cells: DataFrame) -> DataFrame:
    """Format ``user_index, song_index, play_count`` as tab-separated text with 1-based indices."""
    fields = (F.col("user_index") + 1, F.col("song_index") + 1, F.col("play_count"))
    return cells.select(F.concat_ws("\t", *fields).alias("line"))


def _with_numbers(lines: DataFrame) -> DataFrame:
    comma_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(",")))
    return lines.withColumns(
        {"commas": comma_count, "numbers": parse_decimal_list(F.col("line"))}
    )


def _is_numeric() -> Column:
    return F.forall("numbers", F.isnotnull) & all_finite("numbers")


def _with_play_status(flagged_df: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("flaw").isNotNull(), F.col("flaw"))
        .when(~(F.col("known_user") & F.col("known_song")), "unknown_id")
        .when(is_positive(F.col("play_count")), "ok")
        .otherwise("not_positive")
    )
    values = {name: F.col(name) for name in ("user_id", "song_id", "play_count")}
    return _with_status(flagged_df, status, values)


def _with_status(
    lines: DataFrame, status: Column, values: dict[str, Column]
) -> DataFrame:
    is_ok = F.col("status") == "ok"
    return lines.withColumn("status", status).select(
        *_SOURCE_COLUMNS,
        "status",
        *(F.when(is_ok, value).alias(name) for name, value in values.items()),
        F.when(F.col("status").isin(*QUARANTINE_STATUSES), F.col("line")).alias("line"),
    )
