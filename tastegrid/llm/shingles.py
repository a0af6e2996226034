"""Build word shingle sets as sorted 64-bit hashes and compute their exact intersection sizes."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.kernels.batches import lengths_to_offsets
from tastegrid.llm.texts import (
    hash_strings,
    mix64,
    segment_ids,
    segment_remaining_lengths,
    segment_sums,
    split_words,
)

# Number of shingles (membership matrix columns) per matrix multiplication.
_COLUMNS_PER_BLOCK = 4_096


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts, and the size of each set.

    A set holds the distinct n-grams of ``width`` words, after ASCII lowercasing. A shorter text
    yields a single shingle of all its words, and a text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary).view(np.uint64)[words.codes]
    remaining = segment_remaining_lengths(words.counts)
    shingles = hashes
    for step in range(1, width):
        shingles = mix64(shingles) + np.roll(hashes, -step) * (remaining > step)
    is_complete = remaining >= np.repeat(np.minimum(words.counts, width), words.counts)
    shingles = mix64(shingles[is_complete])
    counts = segment_sums(is_complete, words.counts)

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], segment_sums(is_first_occurrence, counts)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets.

    If ``left`` and ``right`` are the same object, the diagonal is not meaningful.
    """
    sets = left if left is right else [*left, *right]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    set_ids = segment_ids(np.array([len(shingle_set) for shingle_set in sets]))[order][
        is_shared
    ]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    for block_start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BLOCK):
        block = slice(
            *columns.searchsorted([block_start, block_start + _COLUMNS_PER_BLOCK])
        )
        membership = np.zeros(
            (len(sets), columns[block][-1] - block_start + 1), np.float32
        )
        membership[set_ids[block], columns[block] - block_start] = 1
        counts += (membership[: len(left)] @ membership[-len(right) :].T).astype(
            np.int64
        )
    return counts
