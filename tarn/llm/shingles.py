"""TF-IDF weighted word shingles, with exact document frequencies over all distinct texts.

Nearly every shingle in a corpus is unique, so one row per shingle would be many times larger than
the text. Texts are instead stored as blocks of word hashes. Each block computes partial shingle
counts and shuffles them as packed arrays to hash-range shards, which return global counts only for
shingles that occur more than once. A shingle in a third of all texts costs one entry per block. If
there are too many blocks for one task, counts are first pre-aggregated by block group (``lot``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count
from pyspark.sql.pandas.types import from_arrow_schema

from tarn.llm.batches import sizes_to_offsets, pack_binary, iter_slices, unpack_binary
from tarn.llm.weighted_sampling import band_keys
from tarn.llm.words import Characters, Words, lookup_sorted, rolling_hashes
from tarn.operators.salting import hash_bucket
from tarn.session import prepare_workers
from tarn.sources.scratch import stage_with_shuffle_cleanup, settled

SHARD_SHINGLES = 1 << 19
LOT_BLOCKS = 1 << 17
# Tolerance for comparing weight sums, so rounding errors do not drop pairs at the threshold.
ROUNDING_TOLERANCE = 1e-9
COUNTS_SCHEMA = "block LONG, shingles BINARY, counts BINARY, shard LONG"
SKETCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "bands": pa.list_(pa.int64()),
        "total": pa.float64(),
        "own_share": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` is found with probability ``1 - (1 - s ** band_size) ** n_bands``.
    The defaults give 0.9993 at the threshold and 0.99999 at 0.85.

    Shingles shared by thousands of near duplicates have a high document frequency, so full IDF
    would stop those texts from matching. ``idf_power`` dampens the IDF; 1 is standard weighting.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 6
    idf_power: float = 0.5

    def weights(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Compute sublinear term frequency times smoothed inverse document frequency."""
        idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs))
        return ((1 + np.log(term_freqs)) * idf**self.idf_power).astype(np.float32)


def _hash_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert texts to 32-bit word hashes. Each batch becomes a block keyed by its first id."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = Words.of(Characters.of(batch["text"][row_slice]))
            yield pa.record_batch(
                {
                    "id": batch["id"][row_slice],
                    "block": pa.repeat(batch["id"][0], len(words.bounds) - 1),
                    "n_words": np.diff(words.bounds),
                    "words": pack_binary(words.hashes.astype(np.uint32), words.bounds),
                }
            )


def _shingle_sets(words: pa.Array, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's sorted distinct shingles and counts. Short texts yield one shingle."""
    hashes, offsets = unpack_binary(words, np.uint32)
    shingle_hashes = rolling_hashes(hashes, length)
    return [
        np.unique_counts(
            shingle_hashes[start : end - length + 1]
            if end - start >= length
            else rolling_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]


def _count_block_shingles(
    texts: pa.RecordBatch, length: int, n_shards: int
) -> pa.RecordBatch:
    """Compute shingle document frequencies within one block, returning one row per shard."""
    shingle_sets = _shingle_sets(texts["words"], length)
    shingles, counts = np.unique_counts(
        np.concatenate([distinct for distinct, _ in shingle_sets])
    )
    shards, sizes = np.unique_counts((shingles >> 32) * np.uint64(n_shards) >> 32)
    offsets = sizes_to_offsets(sizes)
    return pa.record_batch(
        {
            "block": pa.repeat(texts["block"][0], len(shards)),
            "shingles": pack_binary(shingles, offsets),
            "counts": pack_binary(counts.astype(np.float32), offsets),
            "shard": shards.astype(np.int64),
        }
    )


def _build_count_responses(
    partial_counts: pa.Table, indices: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Filter ``partial_counts`` to the shingles at ``indices``, with ``totals`` as their counts."""
    shingles, offsets = unpack_binary(partial_counts["shingles"], np.uint64)
    offsets = np.searchsorted(indices, offsets)
    responses = {
        "block": partial_counts["block"],
        "shingles": pack_binary(shingles[indices], offsets),
        "counts": pack_binary(totals, offsets),
        "shard": partial_counts["shard"],
    }
    return pa.table(responses).filter(np.diff(offsets) > 0)


def _sum_shingle_counts(
    partial_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, their total counts and the inverse indices."""
    shingles, inverse = np.unique_inverse(
        unpack_binary(partial_counts["shingles"], np.uint64)[0]
    )
    totals = np.bincount(
        inverse, unpack_binary(partial_counts["counts"], np.float32)[0]
    )
    return shingles, totals.astype(np.float32), inverse


def _resolve_shard_counts(partial_counts: pa.Table) -> pa.Table:
    """For each block, return the global counts of its shingles that occur in at least two texts."""
    _, totals, inverse = _sum_shingle_counts(partial_counts)
    shared_indices = np.flatnonzero(totals[inverse] > 1)
    return _build_count_responses(
        partial_counts, shared_indices, totals[inverse[shared_indices]]
    )


def _combine_block_group(partial_counts: pa.Table) -> pa.Table:
    """Pre-aggregate a block group's counts for one shard, treating the group as a single block."""
    shingles, totals, _ = _sum_shingle_counts(partial_counts)
    return pa.table(
        {
            "block": partial_counts["lot"][:1],
            "shingles": [shingles.tobytes()],
            "counts": [totals.tobytes()],
            "shard": partial_counts["shard"][:1],
        }
    )


def _distribute_group_counts(partial_counts: pa.Table, answer: pa.Table) -> pa.Table:
    """Map a shard's global counts for a block group (``answer``) back to the group's blocks."""
    repeated, shingles = (
        unpack_binary(table["shingles"], np.uint64)[0]
        for table in (answer, partial_counts)
    )
    matched_indices, lookup_indices = lookup_sorted(repeated, shingles)
    return _build_count_responses(
        partial_counts,
        matched_indices,
        unpack_binary(answer["counts"], np.float32)[0][lookup_indices],
    )


def _resolve_global_counts(partial_counts: DataFrame, n_groups: int = 1) -> DataFrame:
    """Return global counts of each block's repeated shingles. Results are the same for any ``n_groups``."""
    if n_groups <= 1:
        return partial_counts.groupBy("shard").applyInArrow(
            _resolve_shard_counts, COUNTS_SCHEMA
        )

    def group_blocks() -> GroupedData:
        return partial_counts.withColumn("lot", hash_bucket(n_groups, "block")).groupBy(
            "shard", "lot"
        )

    group_counts = _resolve_global_counts(
        group_blocks().applyInArrow(_combine_block_group, COUNTS_SCHEMA)
    )
    return (
        group_blocks()
        .cogroup(group_counts.groupBy("shard", "block"))
        .applyInArrow(_distribute_group_counts, COUNTS_SCHEMA)
    )


def _find_repeated_shingles(
    blocks: DataFrame, length: int, n_words: int, n_blocks: int
) -> DataFrame:
    n_shards = max(math.ceil(n_words / SHARD_SHINGLES), 1)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in pc.unique(batch["block"]):
                yield _count_block_shingles(
                    batch.filter(pc.equal(batch["block"], block_id)), length, n_shards
                )

    partial_counts = blocks.select("block", "words").mapInArrow(
        compute_partial_counts, COUNTS_SCHEMA
    )
    return _resolve_global_counts(
        partial_counts, math.ceil(n_blocks / LOT_BLOCKS)
    ).drop("shard")


def _sketch_block(
    texts: pa.Table, global_counts: pa.Table, n_texts: int, similarity: SimilarityConfig
) -> Iterator[dict]:
    repeated, first_indices = np.unique(
        unpack_binary(global_counts["shingles"], np.uint64)[0], return_index=True
    )
    totals = unpack_binary(global_counts["counts"], np.float32)[0][first_indices]
    shingle_sets = _shingle_sets(texts["words"], similarity.shingle_words)
    for text_id, (shingles, term_freqs) in zip(texts["id"].to_pylist(), shingle_sets):
        shared_indices, lookup_indices = lookup_sorted(repeated, shingles)
        if not len(shared_indices):
            continue
        doc_freqs = np.ones(len(shingles))
        doc_freqs[shared_indices] = totals[lookup_indices]
        weights = similarity.weights(term_freqs, doc_freqs, n_texts)
        total_weight = weights.sum(dtype=float)
        unique_fraction = 1 - weights[shared_indices].sum(dtype=float) / total_weight
        if 1 - unique_fraction >= similarity.threshold - ROUNDING_TOLERANCE:
            yield {
                "id": text_id,
                "bands": band_keys(
                    shingles, weights, similarity.n_bands, similarity.band_size
                ),
                "total": total_weight,
                "own_share": unique_fraction,
                "shingles": shingles[shared_indices].tobytes(),
                "weights": weights[shared_indices].tobytes(),
            }


def sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialise sketches of the distinct texts (``id``, ``text``) that may have a near duplicate.

    Each row holds a text's LSH ``bands``, its ``total`` weight, and the ``shingles`` it shares with
    any other text, along with their ``weights``. ``own_share`` is the fraction of the weight from
    shingles unique to the text. That weight never contributes to an intersection, so texts with too
    much of it cannot reach the threshold and are pruned without loss of recall.
    """
    prepare_workers(texts.sparkSession)
    words = texts.mapInArrow(
        _hash_word_blocks, "id LONG, block LONG, n_words LONG, words BINARY"
    )
    with settled(words, "words") as blocks:
        stats = blocks.agg(count("*"), F.sum("n_words"), approx_count_distinct("block"))
        n_texts, n_words, n_blocks = stats.first()
        repeated = _find_repeated_shingles(
            blocks, similarity.shingle_words, n_words or 0, n_blocks
        )

        def sketch_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
            rows = _sketch_block(block, global_counts, n_texts, similarity)
            return pa.Table.from_pylist(list(rows), SKETCH_SCHEMA)

        with settled(repeated, "repeated-shingles") as staged_counts:
            cogrouped = blocks.groupBy("block").cogroup(staged_counts.groupBy("block"))
            sketches_df = cogrouped.applyInArrow(
                sketch_block, from_arrow_schema(SKETCH_SCHEMA)
            )
            return stage_with_shuffle_cleanup(sketches_df, "sketches")
