"""Parse a SentencePiece model file into the piece table used to build a tokenisation lattice."""

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
from sentencepiece import SentencePieceProcessor

PIECE_SCHEMA = (
    "piece string, id int, weight double, suffix int, node int, low int, high int"
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0
# Field numbers and model types from the SentencePiece protobuf schema.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_USER_SYMBOLS = 31
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_UNIGRAM, _BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary piece, with space markers replaced by spaces, and its Viterbi metadata.

    For a unigram piece, ``weight`` is the log-probability. A BPE piece is the merge of a left part
    and a right part of ``suffix`` characters. Pieces form a forest in which each piece's parent is
    its right part, and ``node`` is its index in that forest. The preceding text ends with the left
    part at the time of the merge if and only if the last piece of its final tokenisation has a
    node between ``low`` and ``high``, inclusive.
    """

    piece: str
    id: int
    weight: float
    suffix: int = 0
    node: int = 0
    low: int = 0
    high: int = 0


@dataclass(frozen=True)
class PieceModel:
    """A lossless unigram or BPE model, with byte fallback and no text normalisation.

    ``surfaces`` maps each token id to its decoded bytes.
    """

    pieces: list[Piece]
    surfaces: list[bytes]
    byte_ids: list[int]
    is_bpe: bool
    prefix: str

    @classmethod
    def parse(cls, model_proto: bytes) -> Self:
        processor = SentencePieceProcessor(model_proto=model_proto)
        message = _parse_protobuf_fields(model_proto)
        trainer, normalizer = (
            _parse_protobuf_fields(message.get(n, b"")) for n in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        normalizes_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _COLLAPSE_SPACES, True
        )
        if normalizes_text or not all(map(processor.is_byte, byte_ids)):
            raise ValueError(
                "the model must leave text unnormalised and fall back on bytes"
            )
        has_unsupported_options = (
            trainer.get(_SPACE_AS_SUFFIX) or _USER_SYMBOLS in trainer
        )
        if has_unsupported_options or model_type not in (_UNIGRAM, _BPE):
            raise ValueError(
                "the model must be plain unigram or BPE, without user-defined symbols"
            )

        ids = list(range(processor.vocab_size()))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i, *flags in zip(ids, *(check(ids) for check in special_checks))
            if not any(flags)
        ]
        texts = [text.replace(_SPACE_MARK, " ") for text in processor.id_to_piece(ids)]
        pieces = list(map(Piece, texts, ids, processor.get_score(ids)))
        bytes_by_id = {piece.id: piece.piece.encode() for piece in pieces}
        bytes_by_id |= {i: bytes([value]) for value, i in enumerate(byte_ids)}
        return cls(
            pieces=_with_merges(pieces) if model_type == _BPE else pieces,
            surfaces=[bytes_by_id.get(i, b"") for i in range(processor.vocab_size())],
            byte_ids=byte_ids,
            is_bpe=model_type == _BPE,
            prefix=" " if normalizer.get(_DUMMY_PREFIX, True) else "",
        )

    @property
    def unknown_weight(self) -> float:
        """The weight of an out-of-vocabulary character."""
        return min(p.weight for p in self.pieces) - _UNKNOWN_PENALTY

    def joinable_bytes(self) -> np.ndarray:
        """Return a mask of the byte pairs that can be adjacent within a piece or character."""
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for first, second in {
            pair for p in self.pieces for pair in pairwise(p.piece.encode())
        }:
            joinable[first, second] = True
        return joinable


def _with_merges(pieces: list[Piece]) -> list[Piece]:
    """Annotate each piece with its final BPE merge, dropping unreachable pieces.

    A piece's path lists its successive rightmost symbols, and siblings merged later sort first.
    A left part and all pieces that merge it in only after a given rank therefore form a contiguous
    range in sorted order.
    """
    scores = {piece.piece: piece.weight for piece in pieces}
    paths = {text: ((0.0, text),) for text in scores if len(text) == 1}
    merges = {text: merge for text in scores if (merge := _last_merge(text, scores))}
    for text in sorted(merges, key=len):
        if not all(part in paths for part in merges[text]):
            raise ValueError(f"the piece {text!r} holds a character that is no piece")
        paths[text] = (*paths[merges[text][1]], (scores[text], text))
    # Node 0 is reserved for out-of-vocabulary characters.
    nodes = sorted([(), *paths.values()])

    def annotate_piece(piece: Piece) -> Piece:
        indexed_piece = piece._replace(node=bisect_left(nodes, paths[piece.piece]))
        if piece.piece not in merges:
            return indexed_piece
        left, right = merges[piece.piece]
        low = bisect_left(nodes, paths[left])
        end = bisect_left(nodes, (*paths[left], (piece.weight,)))
        return indexed_piece._replace(suffix=len(right), low=low, high=end - 1)

    return [annotate_piece(piece) for piece in pieces if piece.piece in paths]


def _last_merge(text: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Return the symbol pair whose BPE merge produces ``text``, or None if there is none."""
    symbols, last_rank = list(text), -math.inf
    while merges := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        if min(merges)[0] < last_rank:
            raise ValueError(
                f"the piece {text!r} is ranked before a part that it is made of"
            )
        if len(symbols) == 2:
            return symbols[0], symbols[1]
        last_rank, index = min(merges)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return None


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Return each protobuf field's last value, to read settings the library does not expose."""
    fields, pos = {}, 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            fields[field_number], pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            fields[field_number], pos = message[pos : pos + size], pos + size
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
