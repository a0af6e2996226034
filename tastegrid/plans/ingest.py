"""Jobs that ingest and audit raw input, accounting for every row."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.lines import get_accepted_rows, get_quarantined_lines
from tastegrid.operators.plays import audit_reports
from tastegrid.plans.inputs import load_parsed_plays, load_parsed_points
from tastegrid.sources.store import Store
from tastegrid.sources.tables import FEATURES, Tables


def play_lines_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    text: str | None = None,
    shape: tuple[int, ...] = (),
) -> DataFrame:
    """Parse tab-separated play-count lines and assign each a validation status.

    Reads the files at ``text`` if given, otherwise the ``play_lines`` table. Valid ids come from
    the listener and song tables, or range from 1 to the dimensions in ``shape``. Writes
    ``accepted``, where ``line_id`` preserves input order, and ``quarantine``, with each invalid
    line's text and rejection reason.
    """
    return _publish(
        load_parsed_plays(Tables(spark, folder, shape), text), Store(spark, output)
    )


def point_lines_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    text: str | None = None,
    width: int = FEATURES,
) -> DataFrame:
    """Parse comma-separated lines into labelled feature vectors, each with a validation status.

    Reads the files at ``text`` if given, otherwise the ``point_lines`` table. Writes valid points
    to ``accepted``, and lines with the wrong field count or non-numeric values to ``quarantine``.
    If ``width`` is 0, the most common width is used.
    """
    parsed, _ = load_parsed_points(Tables(spark, folder), text, width)
    return _publish(parsed, Store(spark, output))


def play_counts_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the play-count rows kept for training, superseded by later rows, or dropped."""
    tables = Tables(spark, folder)
    return audit_reports(tables.read("play_counts"), tables.listeners, tables.songs)


def _publish(parsed: DataFrame, store: Store) -> DataFrame:
    store.put(
        accepted=get_accepted_rows(parsed), quarantine=get_quarantined_lines(parsed)
    ).commit()
    return parsed.drop("line")
