"""Counter-based RNG: compute any sample in a row's sequence directly from its 64-bit seed."""

import numpy as np

# SplitMix64 constants (Steele, Lea and Flood, OOPSLA 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def uniform_draws(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return uniform samples from [0, 1) at ``positions`` in the sequences seeded by ``bits``."""
    state = bits.view(np.uint64) + (positions.astype(np.uint64) + 1) * np.uint64(
        _SPLITMIX_INCREMENT
    )
    for shift, multiplier in _SPLITMIX_ROUNDS:
        state ^= state >> shift
        state *= np.uint64(multiplier)
    return (state >> 11) * 2.0**-53


def normal_draws(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return standard normal samples, applying the Box-Muller transform to pairs of uniforms."""
    radius = np.sqrt(-2 * np.log(1 - uniform_draws(bits, 2 * positions)))
    return radius * np.cos(2 * np.pi * uniform_draws(bits, 2 * positions + 1))
