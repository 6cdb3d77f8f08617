"""Split texts into passages and extract a compact feature vector for each."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tarn.llm.batches import sizes_to_offsets, offsets_to_segment_ids
from tarn.llm.words import (
    GOLDEN_GAMMA,
    N_CODE_POINTS,
    Characters,
    Words,
    character_table,
    rolling_hashes,
)

SPACE, LINE_END, LETTER, CAPITAL, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL = range(8)
N_CHAR_CLASSES = 8
N_LENGTHS = 8
N_WORD_BUCKETS = 64
N_FEATURES = N_CHAR_CLASSES**2 + N_LENGTHS + N_WORD_BUCKETS + 4


@cache
def _build_char_class_table() -> np.ndarray:
    classes = np.full(N_CODE_POINTS, SYMBOL, np.uint8)
    classes[character_table(np.strings.isspace)] = SPACE
    classes[character_table(np.strings.isalpha)] = LETTER
    classes[character_table(np.strings.isupper)] = CAPITAL
    classes[character_table(np.strings.isdigit)] = DIGIT
    for chars, char_class in (
        ("\n\r", LINE_END),
        (".,;:?'\"()-", PUNCTUATION),
        ("!", EXCLAMATION),
    ):
        classes[list(map(ord, chars))] = char_class
    return classes


def _is_repeated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    keys = hashes + group_ids.astype(np.uint64) * GOLDEN_GAMMA
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


@dataclass(frozen=True)
class Passages:
    """Passage features for a batch. Text ``i`` maps to ``features[bounds[i]:bounds[i + 1]]``.

    Features are the relative frequencies of character-class bigrams, word lengths and hashed words,
    three repetition metrics, and the passage length. Each text is featurized independently.
    """

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_words: int) -> "Passages":
        """Split each full text into evenly sized passages. Texts with no words produce none."""
        characters = Characters.of(texts)
        words = Words.of(characters)
        n_words = np.diff(words.bounds)
        text_ids = words.owners()
        n_passages = -(-n_words // max_words)
        offsets = sizes_to_offsets(n_passages)
        total_passages = int(offsets[-1])
        positions = np.arange(len(text_ids)) - words.bounds[text_ids]
        passage_ids = (
            offsets[text_ids] + positions * n_passages[text_ids] // n_words[text_ids]
        )
        passage_sizes = np.bincount(passage_ids, minlength=total_passages)

        def compute_frequencies(
            row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
        ) -> np.ndarray:
            counts = np.bincount(
                row_ids * n_bins + bin_ids, minlength=total_passages * n_bins
            )
            counts = counts.reshape(total_passages, n_bins)
            return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        # A passage runs from its first word to the next passage; outer ones extend to the text bounds.
        first_words = sizes_to_offsets(passage_sizes)[:-1]
        has_words = n_words > 0
        char_starts = words.starts[first_words]
        char_ends = np.roll(char_starts, -1)
        char_starts[offsets[:-1][has_words]] = characters.bounds[:-1][has_words]
        char_ends[offsets[1:][has_words] - 1] = characters.bounds[1:][has_words]
        in_passage = np.repeat(has_words, np.diff(characters.bounds))
        classes = _build_char_class_table().take(characters.codes[in_passage])
        class_bigrams = classes * N_CHAR_CLASSES + np.roll(classes, -1)

        length_bins = np.minimum((words.ends - words.starts - 1) // 2, N_LENGTHS - 1)
        repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (positions > 0)
        trigram_starts = np.flatnonzero(positions + 2 < n_words[text_ids])
        is_repeated_trigram = _is_repeated(
            rolling_hashes(words.hashes, 3)[trigram_starts], text_ids[trigram_starts]
        )
        features = [
            np.sqrt(
                compute_frequencies(
                    offsets_to_segment_ids(sizes_to_offsets(char_ends - char_starts)),
                    class_bigrams,
                    N_CHAR_CLASSES**2,
                )
            ),
            compute_frequencies(passage_ids, length_bins, N_LENGTHS),
            compute_frequencies(
                passage_ids,
                words.hashes.view(np.int64) % N_WORD_BUCKETS,
                N_WORD_BUCKETS,
            ),
            compute_frequencies(passage_ids, repeats_previous, 2)[:, 1:],
            compute_frequencies(
                passage_ids, _is_repeated(words.hashes, passage_ids), 2
            )[:, 1:],
            compute_frequencies(passage_ids[trigram_starts], is_repeated_trigram, 2)[
                :, 1:
            ],
            np.log(passage_sizes[:, None] / max_words),
        ]
        return cls(np.hstack(features).astype(np.float16), offsets)
