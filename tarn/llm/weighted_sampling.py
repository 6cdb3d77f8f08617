"""Improved consistent weighted sampling (Ioffe, ICDM 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

from functools import cache

import numpy as np

from tarn.llm.words import GOLDEN_GAMMA, mix64

N_UNIFORMS = 5
ELEMENTS_PER_CHUNK = 256


@cache
def _multipliers(n_samples: int) -> np.ndarray:
    counters = np.arange(1, N_UNIFORMS * n_samples + 1, dtype=np.uint64)
    return (mix64(counters * GOLDEN_GAMMA).astype(np.uint32) | 1).reshape(
        N_UNIFORMS, n_samples, 1
    )


def _uniforms(elements: np.ndarray, n_samples: int) -> list[np.ndarray]:
    """Generate five deterministic uniforms in the open interval (0, 1) per sample and element."""
    streams = np.arange(1, N_UNIFORMS + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    draws = []
    for seeds, multipliers in zip(mix64(elements + streams), _multipliers(n_samples)):
        # Use the top 23 bits of the product as the mantissa of a float in [1, 2).
        bits = multipliers * seeds.astype(np.uint32)
        bits >>= 9
        bits |= np.float32(1).view(np.uint32)
        draw = bits.view(np.float32)
        draw -= np.nextafter(np.float32(1), np.float32(0))
        draws.append(draw)
    return draws


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return the signature: a 64-bit hash of each sampled (element, quantised weight) pair."""
    sample_ids = np.arange(n_samples)
    min_keys = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights.astype(np.float32))
    for start in range(0, len(elements), ELEMENTS_PER_CHUNK):
        chunk = slice(start, start + ELEMENTS_PER_CHUNK)
        u1, u2, u3, u4, beta = _uniforms(elements[chunk], n_samples)
        # The paper's r and c follow Gamma(2, 1): the negative log of a product of two uniforms.
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        steps = np.floor(log_weights[chunk] / r + beta)
        log_keys = np.log(c) - r * (steps - beta + 1)

        argmin = log_keys.argmin(axis=1)
        keys = log_keys[sample_ids, argmin]
        best_steps = steps[sample_ids, argmin].astype(np.int64).view(np.uint64)
        samples = np.where(
            keys < min_keys,
            elements[chunk][argmin] + best_steps * GOLDEN_GAMMA,
            samples,
        )
        min_keys = np.minimum(keys, min_keys)
    return mix64(samples + sample_ids.astype(np.uint64))


def band_keys(
    elements: np.ndarray, weights: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Return one key per LSH band. Two sets share a key if all samples in that band match."""
    signature = weighted_minhash(elements, weights, n_bands * band_size)
    return signature.reshape(n_bands, band_size).sum(axis=1).view(np.int64)
