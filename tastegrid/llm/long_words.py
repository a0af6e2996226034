"""Segment arbitrarily long words in time and memory linear in their length.

This is the Viterbi pass from ``piece_lattice``, with the same edges and comparisons, but it appends
to its state in place, which Spark's ``aggregate`` cannot do.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.piece_model import Piece, PieceModel


def segment_long_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Segment each ``word`` and add its token ids as an ``ids`` column."""
    segmenter = words.sparkSession.sparkContext.broadcast(_Segmenter(model))

    @F.arrow_udf("array<int>")
    def segment(texts: pa.Array) -> pa.Array:
        return pa.array(
            (segmenter.value.ids(text.as_py()) for text in texts), pa.list_(pa.int32())
        )

    return words.withColumn("ids", segment("word"))


class _Segmenter:
    def __init__(self, model: PieceModel):
        self._pieces = {piece.piece: piece for piece in model.pieces}
        self._longest = max(map(len, self._pieces))
        # Placeholder for a single out-of-vocabulary character.
        self._unknown = Piece("?", -1, model.unknown_weight)
        self._is_bpe = model.is_bpe
        self._byte_ids = model.byte_ids

    def ids(self, word: str) -> list[int]:
        best_edges, end, reversed_ids = self._best_edges(word), len(word), []
        while end:
            edge = best_edges[end - 1]
            if edge is self._unknown:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                ]
            else:
                reversed_ids.append(edge.id)
            end -= len(edge.piece)
        return reversed_ids[::-1]

    def _best_edges(self, word: str) -> list[Piece]:
        # SentencePiece sums in float32, and its rounding breaks ties on paths this long.
        best_edges, scores = [], [np.float32(0)]
        for end in range(1, len(word) + 1):
            best = self._pieces.get(word[end - 1], self._unknown)
            best_score = scores[end - 1] + best.weight
            for size in range(2, min(end, self._longest) + 1):
                if (edge := self._pieces.get(word[end - size : end])) is None:
                    continue
                if self._is_bpe:
                    prev = best_edges[end - edge.suffix - 1]
                    is_better = (
                        len(best.piece) == edge.suffix
                        and edge.low <= prev.node <= edge.high
                    )
                else:
                    is_better = scores[end - size] + edge.weight >= best_score
                if is_better:
                    best = edge
                    best_score = scores[end - size] + edge.weight
            best_edges.append(best)
            scores.append(best_score)
        return best_edges
