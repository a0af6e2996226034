"""A size-bounded Bloom filter over a distributed table of 64-bit hashes."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import to_array
from tastegrid.llm.texts import hash_buckets
from tastegrid.runtime.limits import Limits, pieces

_KEYS_PER_CELL = 2
_BROADCAST_DIVISOR = 8


class KeyFilter(NamedTuple):
    """A blocked Bloom filter. It has false positives only, so pre-filtering changes no result."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Build a filter. The low 12 bits of ``key`` select two bits; the rest select the cell."""
        max_bytes = Limits.of(table.sparkSession).broadcast_bytes // _BROADCAST_DIVISOR
        cells = np.zeros(
            min(pieces(table.count(), _KEYS_PER_CELL), pieces(max_bytes, 8)), np.int64
        )
        mask = F.expr(
            "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
        )
        cell = F.pmod(F.shiftright("key", 12), F.lit(len(cells)))
        indices, values = map(
            to_array, table.groupBy(cell).agg(F.bit_or(mask)).toArrow().columns
        )
        cells[indices] = values
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[hash_buckets(keys >> 12, len(self.cells))]
        return (cells >> (keys & 63)) & (cells >> (keys >> 6 & 63)) & 1 == 1
