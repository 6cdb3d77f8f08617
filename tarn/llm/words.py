"""Vectorised character lookup, word segmentation and hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from tarn.llm.batches import sizes_to_offsets, offsets_to_segment_ids

N_CODE_POINTS = 0x110000
# Kana and Han ideographs are written without spaces, so each character counts as a word.
UNSPACED_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
# The odd integer nearest to 2 ** 64 divided by the golden ratio, and the SplitMix64 multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ values >> 30) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31


@cache
def character_table(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Build a lookup table by applying an ``np.strings`` predicate to every code point."""
    return predicate(np.arange(N_CODE_POINTS, dtype=np.uint32).view("U1"))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map letters, marks and digits to lowercase, and all other code points to 0."""
    codes = np.arange(N_CODE_POINTS, dtype=np.uint32)
    # Treat non-alphanumeric characters that can continue an identifier as combining marks.
    non_alnum = np.flatnonzero(~character_table(np.strings.isalnum)[:0x20000])
    marks = [
        code
        for code in non_alnum.tolist()
        if code > 0xFF and f"a{chr(code)}".isidentifier()
    ]
    folded = np.where(character_table(np.strings.isalnum), codes, np.uint32(0))
    folded[marks] = marks
    uppercase = np.flatnonzero(character_table(np.strings.isupper) & (folded > 0))
    folded[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase.tolist()]
    return folded


@dataclass(frozen=True)
class Characters:
    """A flat array of code points for a batch of texts, each padded with a space on both sides.

    Text ``i`` begins at ``bounds[i] + 1``. Null texts are treated as empty.
    """

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        return cls(codes, sizes_to_offsets([len(text) for text in padded]))

    def folded(self) -> np.ndarray:
        """Return lowercased letters, marks and digits, with all other code points set to 0."""
        return _build_case_fold_table().take(self.codes)


@dataclass(frozen=True)
class Words:
    """Case-insensitive words (runs of letters, marks and digits) in a batch of texts.

    Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends``
    index into both ``folded`` and the source :class:`Characters`.
    """

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, characters: Characters) -> "Words":
        folded = characters.folded()
        is_word_char = folded > 0
        is_boundary = is_word_char[1:] != is_word_char[:-1]
        if folded.max(initial=0) >= UNSPACED_RANGES[0][0]:
            is_unspaced = np.any(
                [(folded >= low) & (folded <= high) for low, high in UNSPACED_RANGES], 0
            )
            is_boundary |= is_unspaced[1:] | is_unspaced[:-1]
        starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        bounds = np.searchsorted(starts, characters.bounds)
        return cls(folded, starts, ends, bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return _span_hashes(self.folded, self.starts, self.ends)

    def stem_hashes(self, stem_length: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``stem_length`` characters of each word."""
        ends = np.minimum(self.ends, self.starts + stem_length)
        return _span_hashes(self.folded, self.starts, ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))


@cache
def _short_powers(base: np.uint64) -> np.ndarray:
    return _powers(base, 1 << 19)


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each span using prefix sums. Spans must not start at 0."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers = _short_powers(GOLDEN_GAMMA)
    inverse_powers = _short_powers(inverse)
    if len(codes) > len(powers):
        powers = _powers(GOLDEN_GAMMA, len(codes))
        inverse_powers = _powers(inverse, len(codes))
    prefix_sums = np.cumsum(codes * powers[: len(codes)])
    return mix64(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values, in order of start position."""
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:n_windows].astype(np.uint64)
    for offset in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + n_windows]
    return mix64(hashes)


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys, first in ``keys`` and then in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    match_indices = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return match_indices, positions[match_indices]
