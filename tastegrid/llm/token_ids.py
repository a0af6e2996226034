"""Encode texts as token ids with a ``tokenizers`` file, caching word encodings per task."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tastegrid.kernels.batches import list_lengths, lengths_to_offsets, to_array
from tastegrid.llm.texts import (
    byte_lengths,
    to_binary_array,
    split_at_boundaries,
    joined_bytes,
    to_list_array,
)

_SPACE, _LINE_FEED, _COMMA, _STOP = _CUT_BEFORE = b" \n,."
# UTF-8 lead bytes of all non-ASCII whitespace, for two-byte and three-byte sequences.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE3)
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 500_000


class TextEncoder:
    """Encodes batches of texts without adding special tokens."""

    def __init__(self, tokenizer_file: bytes):
        # Spark gives each task one core, but the library starts a thread per host core by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's token ids, identical to those from tokenizing the whole text."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        words = split_at_boundaries(
            texts, lambda data: _word_starts(data) | _punctuation_starts(data)
        )
        indices = to_array(pc.index_in(words.vocabulary, self._words).fill_null(-1))
        is_new = indices < 0
        indices = np.where(is_new, len(self._words) + np.cumsum(is_new) - 1, indices)
        new_words = words.vocabulary.filter(is_new)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        # Frequent words tend to appear early, so keep the earliest cache entries.
        self._words = pa.concat_arrays([self._words, new_words])[:_WORD_CACHE_SIZE]
        self._ids = ids[:_WORD_CACHE_SIZE]
        return words.spell(ids.take(indices))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the ids by word using byte offsets."""
        data = joined_bytes(words)
        offsets = lengths_to_offsets(byte_lengths(words))
        continues_chunk = _word_starts(data)[offsets[:-1]]
        continues_chunk[::_WORDS_PER_CALL] = False
        bounds = np.append(offsets[:-1][~continues_chunk], len(data))
        ids = self._encode_each(
            to_binary_array(np.diff(bounds), data).view(pa.string())
        ).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[to_array(ids)])
        return to_list_array(np.diff(token_offsets.searchsorted(offsets)), ids)

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        id_lists = (
            encode([text], add_special_tokens=False)[0].ids for text in to_array(texts)
        )
        return pa.array(
            [np.array(ids, np.int32) for ids in id_lists], pa.list_(pa.int32())
        )


def append_end_token(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each list and return the flattened ids and new list lengths."""
    lengths = list_lengths(ids).astype(np.int64)
    return np.insert(to_array(ids.flatten()), np.cumsum(lengths), end_id), lengths + 1


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark spaces and line feeds that start a whitespace run, always byte-level token starts."""
    is_start = (data == _SPACE) | (data == _LINE_FEED)
    space_indices = np.flatnonzero(is_start)
    prev1, prev2, prev3 = (
        data.take(space_indices - lag, mode="clip") for lag in (1, 2, 3)
    )
    low, high = _THREE_BYTE_LEADS
    may_be_space = (prev2 == _TWO_BYTE_LEAD) | ((prev3 >= low) & (prev3 <= high))
    is_start[space_indices] = (prev1 > _SPACE) & ~may_be_space
    return is_start


def _punctuation_starts(data: np.ndarray) -> np.ndarray:
    """Mark commas and periods after an ASCII letter, which always start a byte-level token."""
    previous = np.roll(data, 1) | 0x20
    return (
        ((data == _COMMA) | (data == _STOP))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths by token id for a plain byte-level BPE tokenizer, otherwise None."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet())
        and not any(
            t.lstrip or t.rstrip or t.single_word for t in added_tokens.values()
        )
        and not any(
            set(t.content.encode()) & set(_CUT_BEFORE) for t in added_tokens.values()
        )
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes
