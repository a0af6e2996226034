"""HyperMinHash sketches (Yu and Weber, TKDE 2020) for sets of 64-bit hashes.

The top bits of a hash select its bucket. For the minimum hash in each bucket, a 16-bit register
stores the leading-zero count and the first mantissa bits that follow. An empty bucket stores 0.
"""

import math
from dataclasses import dataclass

import numpy as np

from tastegrid.llm.texts import mix64, segment_ids

# Number of hash bits that a double can represent exactly.
_PRECISION = 53
# Maximum number of register comparisons per chunk.
_MAX_COMPARISONS = 1 << 22


@dataclass(frozen=True)
class HyperMinHash:
    """Sketch dimensions and LSH banding parameters.

    With the defaults (42 bands of 6 registers), two sets with similarity 0.8 share no band with a
    probability of about 3e-6. The false-negative rate is far lower for more similar sets.
    """

    bucket_bits: int = 8
    mantissa_bits: int = 10
    band_registers: int = 6

    def __post_init__(self) -> None:
        if not (1 <= self.bucket_bits <= 11 and 1 <= self.mantissa_bits <= 10):
            raise ValueError(
                "a sketch has 1 to 11 bucket bits and 1 to 10 mantissa bits"
            )

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def registers(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one register row per set. ``hashes`` concatenates the sets, each ascending."""
        buckets = (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.int64)
        slots = segment_ids(sizes) * self.buckets + buckets
        min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
        suffix = (hashes[min_indices] << np.uint64(self.bucket_bits)) >> np.uint64(
            64 - _PRECISION
        )
        fraction, exponent = np.frexp(np.maximum(suffix, 1).astype(np.float64))
        leading_zeros = _PRECISION - exponent
        mantissa = ((2 * fraction - 1) * (1 << self.mantissa_bits)).astype(np.int32)
        registers = np.zeros(len(sizes) * self.buckets, np.uint16)
        registers[slots[min_indices]] = (
            leading_zeros + 1
        ) << self.mantissa_bits | mantissa
        return registers.reshape(len(sizes), self.buckets)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per LSH band for each sketch. The sets must be non-empty."""
        num_bands = self.buckets // self.band_registers
        banded = self._densified(registers)[:, : num_bands * self.band_registers]
        keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
        for values in np.hsplit(banded, self.band_registers):
            keys = mix64(keys + values)
        return keys.view(np.int64)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarities between ``left`` and ``right`` sketches.

        Short registers can match by chance, so the estimate subtracts the expected number of
        collisions for sets with these sizes and approximately this overlap.
        """
        step = max(1, _MAX_COMPARISONS // right.size)
        chunks = (
            left[start : start + step, None] == right
            for start in range(0, len(left), step)
        )
        num_equal = np.vstack([chunk.sum(axis=2, dtype=np.int16) for chunk in chunks])
        both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
        matches = num_equal - both_empty
        occupied = self.buckets - both_empty
        loads = self._loads(left)[:, None], self._loads(right)
        return (
            matches - self._expected_collisions(*loads, matches / occupied)
        ) / occupied

    def lowest_estimate(self, similarity: float) -> float:
        """Return a practical lower bound on estimates: ``similarity`` minus six standard errors."""
        return similarity - 6 * math.sqrt(similarity * (1 - similarity) / self.buckets)

    def _loads(self, registers: np.ndarray) -> np.ndarray:
        """Estimate hashes per bucket as occupied buckets / sum of minima (1 for empty buckets)."""
        exponent, mantissa = np.divmod(
            registers.astype(np.int32), 1 << self.mantissa_bits
        )
        minima = np.ldexp(1 + mantissa / (1 << self.mantissa_bits), -exponent)
        return np.count_nonzero(registers, axis=1) / minima.sum(axis=1)

    def _expected_collisions(
        self, load_a: np.ndarray, load_b: np.ndarray, jaccard: np.ndarray
    ) -> np.ndarray:
        """Estimate how many buckets have different minimum hashes but equal registers.

        Minima are exponential with the loads as rates, and a register near x spans x * width.
        """
        width = 2.0**-self.mantissa_bits / (2 * math.log(2))
        union_load = (load_a + load_b) / (1 + jaccard)
        collision_factor = np.maximum(
            load_a * load_b / union_load**2 - jaccard * (1 + jaccard) / 2, 0
        )
        return (
            self.buckets
            * width
            * collision_factor
            * (1 - np.exp(-union_load) * (1 + union_load))
        )

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        """Fill each empty bucket from the first occupied one in its own fixed probe sequence.

        Otherwise all short texts would collide on their empty bands (Shrivastava, ICML 2017).
        """
        bucket_ids = np.arange(self.buckets, dtype=np.uint32)
        tagged = registers | bucket_ids << 16
        probe_hashes = mix64(np.arange(self.buckets**2, dtype=np.uint64)).reshape(
            self.buckets, -1
        )
        rows, buckets = np.nonzero(registers == 0)
        for probes in np.argsort(probe_hashes, axis=0):
            filled = registers[rows, probes[buckets]] > 0
            tagged[rows[filled], buckets[filled]] = tagged[
                rows[filled], probes[buckets[filled]]
            ]
            rows, buckets = rows[~filled], buckets[~filled]
        return tagged
