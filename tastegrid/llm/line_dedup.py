"""Deduplicate runs of consecutive lines across a corpus using a suffix array.

Each document is a sequence of non-blank lines, and identical lines share an id. A unique line
cannot be part of a repeat, so it only terminates the preceding suffixes. All copies of a run are
adjacent in the suffix array, in an interval whose longest common prefixes cover the run. At each
line, the deepest interval that contains an earlier suffix gives the maximal repeated run to remove.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.kernels.batches import to_array
from tastegrid.llm.lcp_intervals import longest_earlier_repeats
from tastegrid.llm.suffix_array import POSITION_COLUMNS, suffix_array
from tastegrid.llm.tables import (
    join_lookup,
    document_key,
    to_keyed_rows,
    from_keyed_rows,
)
from tastegrid.llm.texts import (
    WHITE_SPACE,
    map_texts,
    to_list_array,
    split_lines,
    to_structs,
)
from tastegrid.operators.lookups import look_up
from tastegrid.runtime.scratch import materialize, materialize_result

MIN_CHARS = 50
# A line found in this many documents is not a coincidental duplicate, however short it is.
COMMON_DOCUMENTS = 10


def find_repeated_runs(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    common_doc_freq: int = COMMON_DOCUMENTS,
) -> DataFrame:
    """Return the maximal spans that duplicate earlier lines, as ``document, start, end``.

    ``document`` is a ``document_key``. Positions index non-blank lines from 0, end exclusive. A
    line is in a span if it belongs to a run of at least ``min_lines`` lines and ``min_chars``
    characters that also starts earlier, in the same document or in one with a smaller key.
    ``min_chars`` is waived if every line of a run occurs in at least ``common_doc_freq`` documents.
    """
    if min_chars < 1 or min_lines < 1:
        raise ValueError("a run has at least one line and one character")

    def compute_spans() -> DataFrame:
        repeated = _find_repeated_lines(documents, common_doc_freq)
        lines = materialize(_with_min_run_length(repeated, min_chars, min_lines))
        n_removable = F.expr("IF(repeat >= needed, repeat, least(repeat, common))")
        matches = longest_earlier_repeats(suffix_array(lines)).withColumn(
            "repeat", n_removable
        )
        return _merge_overlapping_runs(matches.where(F.col("repeat") >= min_lines))

    return materialize_result(documents.sparkSession, compute_spans)


def remove_repeated_runs(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    count_column: str | None = None,
    drop_emptied: bool = False,
    common_doc_freq: int = COMMON_DOCUMENTS,
) -> DataFrame:
    """Remove the ``find_repeated_runs`` spans from ``text``, including blank lines inside them.

    Lines are split on line feeds and compared exactly. The first occurrence of a line is always
    kept. A short line is removed only as part of a longer run or if it occurs in at least
    ``common_doc_freq`` documents. A fully duplicated document is left blank, or dropped if
    ``drop_emptied`` is set. All other rows and columns are preserved, and null text stays null.
    Null ids sort last, ties on id are broken by text hash, and rows with the same id and text count
    as one document and get the same result. If given, ``count_column`` holds the number of
    non-blank lines removed.
    """
    spans = find_repeated_runs(documents, min_chars, min_lines, common_doc_freq)
    removals = materialize(
        spans.groupBy("document").agg(
            F.sort_array(F.collect_list(F.array("start", "end"))).alias("runs"),
            F.sum(F.col("end") - F.col("start")).alias("removed"),
        )
    )

    @F.arrow_udf("string")
    def remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs.to_pylist())
        return pa.array(
            [
                ranges and _remove_line_ranges(text.as_py(), ranges)
                for text, ranges in pairs
            ],
            pa.string(),
        )

    text = F.col("row.text")
    affected_text = F.when(F.col("runs").isNotNull(), F.make_valid_utf8(text))
    updates = {"text": F.coalesce(remove_runs(affected_text, "runs"), text)}
    if count_column:
        updates[count_column] = F.coalesce("removed", F.lit(0))
    # Sizing by span count also bounds the arrays. If they fit in a broadcast, no text is shuffled.
    joined = look_up(
        to_keyed_rows(documents), removals, "document", "left", size=spans.count()
    )
    if drop_emptied:
        nonblank = F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
        )
        joined = joined.where(
            F.col("runs").isNull() | (F.col("removed") < F.size(nonblank))
        )
    return from_keyed_rows(joined, **updates)


def _find_repeated_lines(documents: DataFrame, common_doc_freq: int) -> DataFrame:
    """Return ``sequence, position, chars, symbol, is_common`` for lines seen more than once."""

    def hash_lines(texts: pa.StringArray) -> pa.ListArray:
        distinct, codes, counts = split_lines(texts)
        digests = map(xxhash.xxh3_128_digest, to_array(distinct.cast(pa.binary())))
        lines = to_structs(
            digest=pa.array(digests, pa.binary()), chars=pc.utf8_length(distinct)
        )
        return to_list_array(counts, lines.take(codes))

    line_hashes = map_texts(hash_lines, "array<struct<digest:binary, chars:int>>")
    # With a non-outer explode, Spark would infer a filter that runs the UDF again on every text.
    lines = materialize(
        documents.select(document_key(), line_hashes.alias("lines"))
        .select("document", F.posexplode_outer("lines"))
        .select("document", "pos", "col.*")
        .toDF(*POSITION_COLUMNS, "digest", "chars")
    ).where("position IS NOT NULL")
    counts_by_document = lines.groupBy("digest", "sequence").count()
    line_counts = counts_by_document.groupBy("digest").agg(
        F.sum("count").alias("count"),
        (F.count("*") >= common_doc_freq).alias("is_common"),
    )
    symbol = F.monotonically_increasing_id().alias("symbol")
    line_ids = line_counts.where("count > 1").select("digest", symbol, "is_common")
    return join_lookup(lines, line_ids, "digest").drop("digest").distinct()


def _with_min_run_length(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Add each suffix's ``length`` and the number of lines ``needed`` to qualify as a run.

    ``needed`` is null if the whole suffix is too short. ``common`` counts its leading common lines.
    """
    document_window = Window.partitionBy("sequence").orderBy("position")
    with_offsets = lines.withColumns(
        {
            "stretch": F.col("position") - F.row_number().over(document_window),
            "offset": F.sum("chars").over(document_window) - F.col("chars"),
        }
    )
    span_window = Window.partitionBy("sequence", "stretch")
    length = F.max("position").over(span_window) - F.col("position") + 1
    chars = F.max(F.col("offset") + F.col("chars")).over(span_window) - F.col("offset")
    lines_to_min_chars = F.count("*").over(
        span_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    is_long_enough = (chars >= min_chars) & (length >= min_lines)
    min_length = F.when(
        is_long_enough, F.greatest(lines_to_min_chars, F.lit(min_lines))
    )
    suffix_window = span_window.orderBy(F.desc("position"))
    next_rare = F.min(F.when(~F.col("is_common"), F.col("position"))).over(
        suffix_window
    )
    n_common = F.coalesce(next_rare - F.col("position"), length).alias("common")
    return with_offsets.select(
        *POSITION_COLUMNS,
        "symbol",
        length.alias("length"),
        min_length.alias("needed"),
        n_common
    )


def _merge_overlapping_runs(matches: DataFrame) -> DataFrame:
    window = Window.partitionBy("sequence").orderBy("position")
    end = F.col("position") + F.col("repeat")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_start = F.when(
        F.col("position") > F.coalesce(prev_max_end, F.lit(-1)), F.col("position")
    )
    runs = matches.withColumn("opens", span_start).withColumn(
        "start", F.max("opens").over(window)
    )
    return runs.groupBy(F.col("sequence").alias("document"), "start").agg(
        F.max(end).alias("end")
    )


def _remove_line_ranges(text: str, ranges: Sequence[Sequence[int]]) -> str:
    lines = text.split("\n")
    nonblank_indices = [
        index for index, line in enumerate(lines) if line.strip(WHITE_SPACE)
    ]
    output_lines, next_index = [], 0
    for start, end in ranges:
        output_lines += lines[next_index : nonblank_indices[start]]
        next_index = nonblank_indices[end - 1] + 1
    return "\n".join(output_lines + lines[next_index:])
