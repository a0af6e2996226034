"""Dictionary encoding for a table's most frequent 64-bit keys, which codecs cannot compress."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import to_array
from tastegrid.llm.texts import (
    hash_buckets,
    to_binary_array,
    joined_bytes,
    segment_sums,
    to_structs,
)
from tastegrid.runtime.limits import Limits

PACKED_SCHEMA = "struct<codes: binary, others: binary>"

_CODE = np.dtype([("low", "<u2"), ("high", "u1")])
_NO_CODE = (1 << 8 * _CODE.itemsize) - 1
_SLOTS_PER_KEY = 4
_BROADCAST_DIVISOR = 16


class KeyDictionary(NamedTuple):
    """Losslessly encodes a key as its index in ``keys``, storing unknown keys verbatim."""

    keys: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Build a dictionary by hashing each ``key`` to a slot, keeping the highest ``count``."""
        max_slots = (
            Limits.of(table.sparkSession).broadcast_rows(0) // _BROADCAST_DIVISOR
        )
        keys = np.zeros(
            max(1, min(_SLOTS_PER_KEY * table.count(), max_slots, _NO_CODE)), np.int64
        )
        by_slot = table.groupBy(F.pmod("key", F.lit(len(keys))))
        top_keys_df = by_slot.agg(F.max_by("key", "count").alias("key")).select("key")
        top_keys = to_array(top_keys_df.toArrow()["key"])
        keys[top_keys % len(keys)] = top_keys
        return cls(keys)

    def pack(self, lengths: np.ndarray, keys: np.ndarray) -> pa.StructArray:
        """Encode ``keys`` as ``PACKED_SCHEMA`` structs, with ``lengths[i]`` keys in struct i."""
        slots = hash_buckets(keys, len(self.keys))
        is_unknown = self.keys[slots] != keys
        slots[is_unknown] = _NO_CODE
        codes = np.empty(len(keys), _CODE)
        codes["low"], codes["high"] = slots & 0xFFFF, slots >> 16
        unknown_keys = to_binary_array(
            segment_sums(is_unknown, lengths), keys[is_unknown]
        )
        return to_structs(codes=to_binary_array(lengths, codes), others=unknown_keys)

    def unpack(self, packed: pa.ChunkedArray) -> np.ndarray:
        """Decode packed structs into one flat array of keys, preserving order."""
        codes, unknown_keys = map(joined_bytes, packed.combine_chunks().flatten())
        slots = (
            codes.view(_CODE)["high"].astype(np.int32) << 16 | codes.view(_CODE)["low"]
        )
        keys = self.keys.take(slots, mode="clip")
        keys[slots == _NO_CODE] = unknown_keys.view(np.int64)
        return keys
