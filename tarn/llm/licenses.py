"""License detection: find known license templates in documents, with their spans and coverage.

The templates' winnowed fingerprints are broadcast as an inverted index. Each document's
fingerprints select candidate templates and start positions, which are then scored with a banded
word alignment. The scan runs map-side, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from tarn.functions.names import column
from tarn.llm.alignment import GUARANTEED_MATCH_LENGTH, MATCH, align, winnow
from tarn.llm.batches import sizes_to_offsets, map_column, offsets_to_segment_ids
from tarn.llm.license_templates import STANDARD_TEMPLATES, Template
from tarn.llm.words import Characters, Words, lookup_sorted

MAX_TEMPLATE_CHARS = 16 << 20
# An edit changes every fingerprint it overlaps, so a valid match may retain only this fraction.
MIN_FINGERPRINT_MATCH_RATIO = 0.2
# The band's half-width is a quarter of the template's word count, clamped to these limits.
BAND_LIMITS = (4, 64)
MATCHES_SCHEMA = """ARRAY<STRUCT<license: STRING, template: STRING, coverage: DOUBLE, start: LONG,
    end: LONG, spans: ARRAY<STRUCT<start: LONG, end: LONG>>>>"""
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_NAME_FIELDS = {"license": pa.string(), "template": pa.string()}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_MATCH_TYPE = pa.struct(
    {**_NAME_FIELDS, "coverage": pa.float64(), **_SPAN_FIELDS, "spans": _SPANS_TYPE}
)


@dataclass(frozen=True)
class _Match:
    """An alignment of a template with a text. ``places`` holds the matched word positions."""

    template: int
    score: int
    coverage: float
    places: np.ndarray


def _drop_overlapping_matches(matches: list[_Match], n_words: int) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    is_covered, selected = np.zeros(n_words, bool), []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, m.template)):
        if not is_covered[match.places].any():
            is_covered[match.places] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.places[0])


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[Template]) -> None:
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"Templates may hold at most {MAX_TEMPLATE_CHARS} characters"
            )
        self.templates = tuple(templates)
        words, required = (
            Words.of(Characters.of(pa.array(texts, pa.string())))
            for texts in ([t.text for t in templates], [t.required for t in templates])
        )
        self._words = np.split(words.hashes, words.bounds[1:-1])
        self._required = [
            set(w.tolist()) for w in np.split(required.hashes, required.bounds[1:-1])
        ]

        fingerprints, positions = winnow(words)
        order = np.argsort(fingerprints, kind="stable")
        self._prints, counts = np.unique(fingerprints, return_counts=True)
        self._bounds = sizes_to_offsets(counts)
        self._owners = words.owners()[positions[order]]
        self._places = positions[order] - words.bounds[self._owners]
        self._n_prints = np.bincount(self._owners, minlength=len(templates))
        if not self._n_prints.all():
            raise ValueError(
                f"A template needs at least {GUARANTEED_MATCH_LENGTH} letters or digits"
            )

    def _candidates(
        self, words: Words, min_match_ratio: float
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, template index, start positions) where enough fingerprints match."""
        fingerprints, positions = winnow(words)
        matched_indices, key_indices = lookup_sorted(self._prints, fingerprints)
        hit_offsets = sizes_to_offsets(np.diff(self._bounds)[key_indices])
        hit_ids = offsets_to_segment_ids(hit_offsets)
        postings = (
            self._bounds[key_indices[hit_ids]]
            + np.arange(len(hit_ids))
            - hit_offsets[hit_ids]
        )
        positions = positions[matched_indices[hit_ids]]
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        diagonals = positions - words.bounds[text_indices] - self._places[postings]

        pair_keys = text_indices * len(self.templates) + self._owners[postings]
        order = np.argsort(pair_keys, kind="stable")
        unique_keys, group_starts = np.unique(pair_keys[order], return_index=True)
        for pair_key, seeds in zip(
            unique_keys.tolist(), np.split(order, group_starts[1:])
        ):
            text_idx, template_idx = divmod(pair_key, len(self.templates))
            if (
                len(set(postings[seeds].tolist()))
                >= min_match_ratio * self._n_prints[template_idx]
            ):
                yield text_idx, template_idx, diagonals[seeds]

    def _occurrences(
        self,
        template_idx: int,
        text_hashes: np.ndarray,
        seeds: np.ndarray,
        min_coverage: float,
    ) -> Iterator[_Match]:
        """Yield qualifying alignments from each band with enough seeds. May yield duplicates."""
        template_hashes = self._words[template_idx]
        required = self._required[template_idx]
        band = min(max(len(template_hashes) // 4, BAND_LIMITS[0]), BAND_LIMITS[1])
        seeds = np.sort(seeds)
        seed_counts = np.searchsorted(seeds, seeds + band + 1) - np.searchsorted(
            seeds, seeds - band
        )
        min_seeds = (
            min_coverage * MIN_FINGERPRINT_MATCH_RATIO * self._n_prints[template_idx]
        )
        for diagonal in np.unique(seeds[seed_counts >= min_seeds]).tolist():
            window_start = max(diagonal - band, 0)
            window = text_hashes[
                window_start : diagonal + len(template_hashes) + band
            ].copy()
            while required <= set(window.tolist()):
                score, positions = align(
                    template_hashes, window, diagonal - window_start, band
                )
                coverage = len(positions) / len(template_hashes)
                if coverage < min_coverage:
                    break
                if required <= set(window[positions].tolist()):
                    n_unmatched = len(template_hashes) - len(positions)
                    yield _Match(
                        template_idx,
                        score - MATCH * n_unmatched,
                        coverage,
                        positions + window_start,
                    )
                # Mask the matched words and retry: a short notice may occur twice in one band.
                window[positions] = 0

    def scan(self, texts: pa.Array, min_coverage: float) -> pa.Array:
        """Return the license matches for each text in a batch."""
        characters = Characters.of(texts)
        words = Words.of(characters)
        matches_by_text: dict[int, list[_Match]] = {}
        for text_idx, template, seeds in self._candidates(
            words, min_coverage * MIN_FINGERPRINT_MATCH_RATIO
        ):
            text_words = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            matches_by_text.setdefault(text_idx, []).extend(
                self._occurrences(template, text_words, seeds, min_coverage)
            )

        results = [[] for _ in range(len(texts))]
        for text_idx, matches in matches_by_text.items():
            text_words = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
            text_offset = characters.bounds[text_idx] + 1
            starts, ends = (
                words.starts[text_words] - text_offset,
                words.ends[text_words] - text_offset,
            )
            for match in _drop_overlapping_matches(matches, len(starts)):
                runs = np.split(
                    match.places, np.flatnonzero(np.diff(match.places) > 1) + 1
                )
                spans = [(starts[run[0]], ends[run[-1]]) for run in runs]
                template = self.templates[match.template]
                names = template.license, template.name
                results[text_idx].append(
                    (*names, match.coverage, spans[0][0], spans[-1][1], spans)
                )
        return pa.array(results, pa.list_(_MATCH_TYPE))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    text_col: str = "text",
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan each full text and add ``matches``, sorted ``licenses`` and the maximum ``coverage``.

    Each match identifies its license and template. Its coverage is the fraction of template words
    that were aligned, and its ``spans`` are the contiguous runs of those words, as zero-based
    ``[start, end)`` code point offsets. Matching ignores case, whitespace and punctuation. When
    matches overlap, the highest-scoring one is kept, after a penalty for unmatched template words.
    Ties are broken by higher coverage, then by template order.

    Null, empty and unmatched texts get empty arrays and a coverage of 0. All rows are preserved,
    and existing columns with the same names as the three outputs are overwritten.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The least coverage must be above 0 and at most 1")
    spark = docs.sparkSession
    broadcast_index = spark.sparkContext.broadcast(TemplateIndex(templates))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return broadcast_index.value.scan(texts, min_coverage)

    return docs.withColumn(
        "matches", map_column(spark, column(text_col), scan_batch, MATCHES_SCHEMA)
    ).withColumns(
        {
            "licenses": sort_array(array_distinct("matches.license")),
            "coverage": coalesce(array_max("matches.coverage"), lit(0.0)),
        }
    )
