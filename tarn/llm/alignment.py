"""Text fingerprinting by winnowing, and banded local alignment of word sequences."""

import numpy as np

from tarn.llm.batches import sizes_to_offsets
from tarn.llm.words import Words, rolling_hashes

KGRAM_LENGTH = 10
WINNOW_WINDOW_SIZE = 8
# Two texts with a common substring of this many letters are guaranteed to share a fingerprint.
GUARANTEED_MATCH_LENGTH = KGRAM_LENGTH + WINNOW_WINDOW_SIZE - 1
MATCH, MISMATCH, GAP = 2, -1, -1


def _sliding_window_reduce(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Compute a sliding min or max over ``WINNOW_WINDOW_SIZE`` values by doubling the span."""
    span = 1
    while span < WINNOW_WINDOW_SIZE:
        step = min(span, WINNOW_WINDOW_SIZE - span)
        values = reducer(values[:-step], values[step:])
        span = span + step
    return values


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of a batch of texts and the word index at which each starts.

    Follows Schleimer, Wilkerson and Aiken (SIGMOD 2003): whitespace and punctuation are ignored,
    and the minimum k-gram hash of each window is selected. Windows never cross text boundaries.
    """
    word_starts = sizes_to_offsets(words.ends - words.starts)
    hashes = rolling_hashes(words.folded[words.folded > 0], KGRAM_LENGTH)
    minima = _sliding_window_reduce(np.minimum, hashes)
    if not len(minima):
        return minima, np.zeros(0, np.int64)
    boundary_windows = (
        word_starts[words.bounds, None] - np.arange(1, GUARANTEED_MATCH_LENGTH)
    ).ravel()
    minima[
        boundary_windows[(boundary_windows >= 0) & (boundary_windows < len(minima))]
    ] = 0
    # Select a k-gram if its hash equals the largest minimum among the windows that contain it.
    selected = np.flatnonzero(
        hashes
        == _sliding_window_reduce(np.maximum, np.pad(minima, WINNOW_WINDOW_SIZE - 1))
    )
    return hashes[selected], np.searchsorted(word_starts, selected, "right") - 1


def align(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> tuple[int, np.ndarray]:
    """Return the best local alignment score and the positions of the matched words in ``text``.

    Template word ``i`` can only align with words within ``band`` of ``diagonal + i``, so the cost
    is independent of the text length. Ties are broken by the earliest alignment end.
    """
    offsets = np.arange(2 * band + 1)
    positions = diagonal - band + np.arange(len(template))[:, None] + offsets
    in_bounds = (positions >= 0) & (positions < len(text))
    is_match = in_bounds & (text.take(positions, mode="clip") == template[:, None])
    substitution_scores = np.where(is_match, MATCH, MISMATCH)

    scores = np.zeros((len(template) + 1, len(offsets) + 1), np.int64)
    for row, substitution_row in enumerate(substitution_scores):
        prev_row = scores[row]
        best = np.maximum(
            np.maximum(prev_row[:-1] + substitution_row, prev_row[1:] + GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(best - GAP * offsets) + GAP * offsets
        )

    row, offset = divmod(int(scores.argmax()), scores.shape[1])
    matched_positions = []
    while score := scores[row, offset]:
        if score == scores[row - 1, offset] + substitution_scores[row - 1, offset]:
            row -= 1
            if is_match[row, offset]:
                matched_positions.append(positions[row, offset])
        elif score == scores[row - 1, offset + 1] + GAP:
            row, offset = row - 1, offset + 1
        else:
            offset -= 1
    return int(scores.max()), np.array(matched_positions[::-1], np.int64)
