"""Arrow helpers for slicing, splitting and hashing texts within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    list_lengths,
    lengths_to_offsets,
    to_array,
)

WHITE_SPACE = " \t\n\v\f\r"

# Arrays derived from a slice of texts use about 20 times its size in memory.
SLICE_BYTES = 4 << 20
_BYTES_PER_ROW = 256
_SPARK_HASH_SEED = 42
# Shift and multipliers of the MurmurHash3 finaliser.
_MIX_SHIFT = np.uint64(33)
_MIX_MULTIPLIERS = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


class Words(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index ``vocabulary``; ``counts`` is words per text."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    def spell(self, encodings: pa.ListArray) -> pa.ListArray:
        """Concatenate each text's word encodings, given one list per vocabulary entry."""
        lengths = segment_sums(list_lengths(encodings)[self.codes], self.counts)
        return to_list_array(lengths, encodings.take(self.codes).flatten())


def clean_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def map_texts(func: Callable[[pa.StringArray], pa.Array], schema: str) -> Column:
    """Apply ``func`` to size-bounded slices of the ``text`` column using an Arrow UDF."""

    @F.arrow_udf(schema)
    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[rows]) for rows in text_slices(texts))

    return mapped(clean_text())


def slice_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices of about ``target_bytes`` of ``text``, or one oversized text."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], target_bytes))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row ranges of about ``target_bytes`` each, without splitting any text.

    Releases unused memory after the last slice has been processed.
    """
    offsets = lengths_to_offsets(byte_lengths(texts) + _BYTES_PER_ROW)
    slice_ids = offsets[:-1] * round(offsets[-1] / target_bytes) // max(offsets[-1], 1)
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    yield from (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory so a reused worker does not retain its peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return to_array(pc.binary_length(texts))


def joined_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]


def to_binary_array(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Split an array into binary values, with ``lengths`` measured in array elements."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    return encode_words(
        words.filter(non_empty), segment_sums(non_empty, list_lengths(word_lists))
    )


def split_lines(texts: pa.StringArray) -> Words:
    """Split texts on line feeds and encode each non-blank line as a single word."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = (byte_lengths(lines) > 0) & ~to_array(pc.ascii_is_space(lines))
    return encode_words(
        lines.filter(non_blank), segment_sums(non_blank, list_lengths(line_lists))
    )


def split_at_boundaries(
    texts: pa.StringArray, find_starts: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts losslessly at the positions ``find_starts`` marks in their concatenated bytes."""
    data = joined_bytes(texts)
    offsets = lengths_to_offsets(byte_lengths(texts))
    is_boundary = np.append(find_starts(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(np.diff(boundaries), data).view(pa.string())
    return encode_words(words, np.diff(boundaries.searchsorted(offsets)))


def encode_words(words: pa.StringArray, counts: np.ndarray) -> Words:
    """Dictionary-encode ``words``, where ``counts`` gives the number of words in each text."""
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, to_array(encoded.indices), counts)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Hash each string, matching the output of Spark's ``xxhash64``."""
    raw = to_array(strings.cast(pa.large_binary()))
    hashes = map(xxhash.xxh64_intdigest, raw, repeat(_SPARK_HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(raw)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective MurmurHash3 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> _MIX_SHIFT)
    for multiplier in _MIX_MULTIPLIERS:
        values *= multiplier
        values ^= values >> _MIX_SHIFT
    return values


def hash_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Compute ``hashes % num_buckets`` using floor division, which is much faster in NumPy."""
    return hashes - hashes // num_buckets * num_buckets


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values of 64-bit hashes.

    Sorting the high bits with each index packed into the low bits takes half the time of
    ``argsort``, and rarely needs a second sort to resolve prefix collisions.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        refined_order = np.argsort(sorted_hashes, kind="stable")
        return order[refined_order], sorted_hashes[refined_order]
    return order, sorted_hashes


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    mask = lengths > 0
    sums[mask] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][mask], dtype=sums.dtype
    )
    return sums


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_remaining_lengths(lengths: np.ndarray) -> np.ndarray:
    """For each element, count the elements remaining in its segment, including itself."""
    return np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())


def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split an Arrow array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the named fields."""
    return pa.record_batch(fields).to_struct_array()
