"""Lattice-based segmentation of words into pieces, using only built-in Spark SQL functions.

Each word's substrings are joined to the piece table, and the matches form the edges of its lattice.
The higher-order ``aggregate`` function runs Viterbi over them: it keeps the best edge ending at
each position, then backtracks from the end of the word.

In a unigram model, the best edge is the one whose path has the highest total log-probability. BPE
scores are merge ranks, which are not additive. For BPE, an edge replaces the current best edge if
it is the merge that would absorb it, given the preceding best edge. This produces exactly the same
ids as standard BPE merging.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.piece_model import PIECE_SCHEMA, PieceModel
from tastegrid.operators.lookups import look_up
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.scratch import materialize

# Spark copies the accumulator on every iteration, which is cheap for numbers but slow for structs.
# Each edge is therefore bit-packed into one integer, its *step*: node, id + 1 and size.
_NODE_SHIFT, _ID_SHIFT = 36, 12


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to a DataFrame with one row per non-empty ``word``.

    If the input is partitioned by word, edges are built and grouped without a shuffle.
    """
    pieces = materialize(
        create_small_dataframe(words.sparkSession, model.pieces, PIECE_SCHEMA)
    )
    max_piece_length = F.lit(max(len(piece.piece) for piece in model.pieces))
    end, size = F.col("end"), F.col("size")
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "size", F.explode(F.sequence(F.lit(1), F.least(end, max_piece_length)))
        )
        .withColumn("piece", F.substring("word", end - size + 1, size))
    )
    matches = look_up(substrings, pieces, "piece", "left", size=len(model.pieces))
    # A single character is always an edge: without a matching piece, it uses byte fallback.
    edges = matches.where(F.col("id").isNotNull() | (size == 1))
    step = F.expr(f"""
        shiftleft(coalesce(node, 0L), {_NODE_SHIFT}) + shiftleft(coalesce(id + 1, 0L), {_ID_SHIFT})
        + size AS step
    """)
    if model.is_bpe:
        bounds = (
            f"shiftleft(low + 0L, {_NODE_SHIFT})",
            f"shiftleft(high + 1L, {_NODE_SHIFT})",
        )
        score_cols = [
            F.col("suffix"),
            F.expr(bounds[0]).alias("low"),
            F.expr(bounds[1]).alias("high"),
        ]
    else:
        score_cols = [F.coalesce("weight", F.lit(model.unknown_weight)).alias("weight")]
    lattices = edges.groupBy(words.columns).agg(
        F.sort_array(F.collect_list(F.struct("end", "size", step, *score_cols))).alias(
            "edges"
        )
    )
    viterbi = _viterbi_bpe if model.is_bpe else _viterbi_unigram
    ids = viterbi(F.col("edges"), lambda best_edges: _backtrack_ids(best_edges, model))
    return lattices.select(*words.columns, ids.alias("ids"))


def _viterbi_unigram(edges: Column, finish: Callable[[Column], Column]) -> Column:
    """Run Viterbi, storing each best edge with its total path weight. Ties favour longer edges."""

    def relax(best_edges: Column, edge: Column) -> Column:
        path_weight = edge.weight + F.coalesce(
            F.get(best_edges, edge.end - edge.size - 1).total, F.lit(0.0)
        )
        entry = F.struct(edge.step.alias("step"), path_weight.alias("total"))
        return _relax_edge(
            best_edges, edge, entry, path_weight >= best_edges[edge.end - 1].total
        )

    initial_state = F.array().cast("array<struct<step:bigint, total:double>>")
    return F.aggregate(
        edges, initial_state, relax, lambda best_edges: finish(best_edges.step)
    )


def _viterbi_bpe(edges: Column, finish: Callable[[Column], Column]) -> Column:
    def relax(best_edges: Column, edge: Column) -> Column:
        has_right_part = _step_size(best_edges[edge.end - 1]) == edge.suffix
        previous_step = best_edges[edge.end - edge.suffix - 1]
        has_left_part = (previous_step >= edge.low) & (previous_step < edge.high)
        return _relax_edge(best_edges, edge, edge.step, has_right_part & has_left_part)

    return F.aggregate(edges, F.array().cast("array<bigint>"), relax, finish)


def _relax_edge(
    best_edges: Column, edge: Column, entry: Column, is_better: Column
) -> Column:
    """Update the best edge ending at ``edge.end``.

    Edges are sorted by end and size, so the single-character edge initializes each position.
    """
    return (
        F.when(edge.size == 1, F.array_append(best_edges, entry))
        .when(is_better, F.array_append(F.slice(best_edges, 1, edge.end - 1), entry))
        .otherwise(best_edges)
    )


def _backtrack_ids(best_edges: Column, model: PieceModel) -> Column:
    def backtrack(ends: Column, position: Column) -> Column:
        is_predecessor = position == ends[0] - _step_size(best_edges[ends[0] - 1])
        return F.when(is_predecessor, F.array_prepend(ends, position)).otherwise(ends)

    def get_edge_token_ids(end: Column) -> Column:
        piece_id = (
            F.shiftright(best_edges[end - 1] % (1 << _NODE_SHIFT), _ID_SHIFT).cast(
                "int"
            )
            - 1
        )
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring("word", end, 1)), F.lit("(..)")
        )
        byte_ids = F.expr(f"array({', '.join(map(str, model.byte_ids))})")
        fallback_ids = F.transform(
            hex_bytes, lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")]
        )
        return F.when(piece_id >= 0, F.array(piece_id)).otherwise(fallback_ids)

    ends = F.aggregate(
        F.sequence(F.size(best_edges), F.lit(1)), F.array(F.size(best_edges)), backtrack
    )
    return F.flatten(F.transform(ends, get_edge_token_ids))


def _step_size(step: Column) -> Column:
    return step.bitwiseAND((1 << _ID_SHIFT) - 1)
