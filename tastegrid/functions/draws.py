"""Deterministic random values derived from a seed and a row's key columns.

Unlike ``rand``, these do not depend on partitioning, so results are reproducible across task
retries, file layouts and clusters.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.kernels.batches import to_array, to_vectors
from tastegrid.kernels.draws import normal_draws, uniform_draws

DEFAULT_SEED = 42


def random_bits(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys into 64 uniformly distributed bits."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def uniform_vector(width: int, seed: int, *keys: Column) -> Column:
    """Generate a vector of ``width`` independent uniform samples from [0, 1)."""
    return _generate_random_vectors(
        random_bits(seed, F.lit("uniform"), *keys), uniform_draws, width
    )


def normal_vector(width: int, seed: int, *keys: Column) -> Column:
    """Generate a vector of ``width`` independent standard normal samples."""
    return _generate_random_vectors(
        random_bits(seed, F.lit("normal"), *keys), normal_draws, width
    )


def _generate_random_vectors(
    bits: Column, sampler: Callable[..., np.ndarray], width: int
) -> Column:
    # Spark interprets ``transform`` per element, which is several times slower than this Arrow UDF.
    @F.arrow_udf("array<double>")
    def sample_vectors(states: pa.Array) -> pa.Array:
        return to_vectors(sampler(to_array(states)[:, None], np.arange(width)))

    return sample_vectors(bits)
