"""SimHash fingerprinting and neighbour search within a Hamming radius.

The fingerprints follow Charikar (STOC 2002); the search follows Manku, Jain and Das Sarma
(WWW 2007). Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    xxhash64,
)

from tarn.functions.names import column, unique_column_name
from tarn.operators.salting import salted_join, hash_bucket
from tarn.sources.scratch import stage_with_shuffle_cleanup

FINGERPRINT_BITS = 64
# Each 64-bit sum packs the counters for two bits into 32-bit lanes, halving the work per term.
LANE_BITS = 32
BOTH_LANES = 1 << LANE_BITS | 1
MAX_TERM_WEIGHT = 24
# Buckets with more fingerprints than this are split into tiles and compared across multiple tasks.
TILE_ROWS = 256


def _build_shingles(words: Column, ngram_size: int) -> Column:
    """Build word n-grams as structs. Texts with fewer than ``ngram_size`` words yield one term."""
    n_terms = greatest(size(words) - ngram_size + 1, lit(1))
    shifted_words = [
        F.slice(words, i + 1, n_terms).alias(f"word{i}") for i in range(ngram_size)
    ]
    return arrays_zip(*shifted_words)


def fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    ngram_size: int = 2,
) -> DataFrame:
    """Return ``keys`` and a 64-bit ``fingerprint`` for each distinct combination of keys and text.

    Terms are n-grams of ``ngram_size`` lowercased, whitespace-separated words. Each occurrence is
    weighted by its byte length, capped at ``MAX_TERM_WEIGHT``, since longer terms are rarer and
    more discriminative. The weight is added for bits set in the term's hash and subtracted for the
    rest. A fingerprint bit is set if its sum is positive, so ties give 0. The fingerprint depends
    only on the text.

    Null, empty or blank text has fingerprint 0. Null keys are kept, rows are deduplicated, and
    other columns are ignored. Weights are aggregated map-side, so terms are never shuffled.
    """
    content = coalesce(column(text), lit(""))
    words = array_remove(split(lower(content), r"\s+"), "")
    terms = docs.select(
        struct(*map(column, keys)).alias("keys"),
        xxhash64(content).alias("text_hash"),
        words.alias("words"),
    ).select(
        *(col("keys")[key].alias(f"key{i}") for i, key in enumerate(keys)),
        "text_hash",
        inline_outer(_build_shingles(col("words"), ngram_size)),
    )
    group_cols = terms.columns[: len(keys) + 1]
    word_cols = terms.columns[len(group_cols) :]
    term_length = sum(coalesce(octet_length(word), lit(0)) for word in word_cols)
    weighted_hashes = terms.select(
        *group_cols,
        xxhash64(*word_cols).alias("hash"),
        least(term_length, lit(MAX_TERM_WEIGHT)).cast("long").alias("weight"),
    )

    lanes = [f"lane{bit}" for bit in range(LANE_BITS)]
    lane_sums = weighted_hashes.groupBy(*group_cols).agg(
        F.sum("weight").alias("total"),
        *(
            F.sum(shiftright("hash", bit).bitwiseAND(BOTH_LANES) * col("weight")).alias(
                lane
            )
            for bit, lane in enumerate(lanes)
        ),
    )
    bit_weights = [col(lane).bitwiseAND((1 << LANE_BITS) - 1) for lane in lanes]
    bit_weights += [shiftright(lane, LANE_BITS) for lane in lanes]

    def append_bit(acc: Column, bit_weight: Column) -> Column:
        return shiftleft(acc, 1).bitwiseOR((2 * bit_weight > col("total")).cast("long"))

    fingerprint = aggregate(
        array(*reversed(bit_weights)), lit(0).cast("long"), append_bit
    )
    return lane_sums.select(
        *(col(f"key{i}").alias(key) for i, key in enumerate(keys)),
        fingerprint.alias("fingerprint"),
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a signed bitmask per table, selecting the prefix bits of that table's permutation.

    Fingerprints within ``radius`` bits match on at least ``n_blocks - radius`` blocks. There is one
    table per combination of that many blocks, so neighbours share a bucket in at least one table.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"The radius must be below the number of blocks, and that at most {FINGERPRINT_BITS}"
        )
    offsets = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in zip(offsets, offsets[1:])]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [
        (
            mask - (1 << FINGERPRINT_BITS)
            if mask.bit_length() == FINGERPRINT_BITS
            else mask
        )
        for mask in masks
    ]


def near_pairs(
    fingerprints_df: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Find all ``fingerprint`` pairs within ``radius``, as ``low``, ``high`` and ``distance``.

    Fingerprints are deduplicated and nulls dropped. Each pair is emitted only by the first table in
    which it collides, so the output needs no deduplication. More blocks mean more tables with
    longer keys: 6 give 20 tables with 32-bit keys, enough for a few billion fingerprints.
    """
    masks = [lit(mask).cast("long") for mask in table_masks(radius, n_blocks)]
    bucket_cols = ["table", "prefix"]
    fingerprint = col("fingerprint")
    entries = (
        fingerprints_df.select("fingerprint")
        .dropna()
        .distinct()
        .select(
            fingerprint,
            posexplode(array(*map(fingerprint.bitwiseAND, masks))).alias(*bucket_cols),
        )
    )
    shared_buckets = (
        entries.groupBy(*bucket_cols)
        .count()
        .filter(col("count") > 1)
        .select(*bucket_cols, ceil(col("count") / TILE_ROWS).alias("n_tiles"))
    )
    members = salted_join(
        entries,
        stage_with_shuffle_cleanup(shared_buckets, "buckets"),
        bucket_cols,
        "fingerprint",
    )
    members = stage_with_shuffle_cleanup(members, "bucket-members")

    assigned_tile = hash_bucket(col("n_tiles"), fingerprint)
    all_tiles = explode(sequence(lit(0).cast("long"), col("n_tiles") - 1))
    low_df = members.select(
        *bucket_cols,
        fingerprint.alias("low"),
        assigned_tile.alias("x"),
        all_tiles.alias("y"),
    )
    high_df = members.select(
        *bucket_cols,
        fingerprint.alias("high"),
        all_tiles.alias("x"),
        assigned_tile.alias("y"),
    )
    low, high = col("low"), col("high")
    prefix_matches = [low.bitwiseXOR(high).bitwiseAND(mask) == 0 for mask in masks]
    first_table = array_position(array(*prefix_matches), True) - 1
    return (
        low_df.join(high_df, [*bucket_cols, "x", "y"])
        .filter(
            (low < high)
            & (distance(low, high) <= radius)
            & (first_table == col("table"))
        )
        .select(low, high, distance(low, high).alias("distance"))
    )


def with_neighbours(
    fingerprints_df: DataFrame, key: str = "doc_id", radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius``, and ``first_near``.

    ``first_near`` is the smallest key within the radius, including the row's own. The input should
    be materialised. Exact duplicates are counted per fingerprint and never expanded into pairs.
    Rows with a null fingerprint get nulls. Existing columns with the output names are overwritten.
    """
    fingerprint_stats = fingerprints_df.groupBy("fingerprint").agg(
        count("*").alias("n_near"), F.min(column(key)).alias("first_near")
    )
    fingerprint_stats = stage_with_shuffle_cleanup(fingerprint_stats, "fingerprints")
    pairs = stage_with_shuffle_cleanup(
        near_pairs(fingerprint_stats, radius, n_blocks), "near-pairs"
    )
    symmetric_pairs = pairs.select("low", "high").union(pairs.select("high", "low"))
    neighbour_stats = (
        salted_join(
            symmetric_pairs.toDF("centre", "fingerprint"),
            fingerprint_stats,
            ["fingerprint"],
            "centre",
        )
        .select(col("centre").alias("fingerprint"), "n_near", "first_near")
        .unionByName(fingerprint_stats)
        .groupBy("fingerprint")
        .agg(
            (F.sum("n_near") - 1).alias("n_near"),
            F.min("first_near").alias("first_near"),
        )
    )
    row_id_col = unique_column_name(fingerprints_df, "_identity")
    keyed_df = fingerprints_df.drop("n_near", "first_near").withColumn(
        row_id_col, column(key)
    )
    return salted_join(
        keyed_df, neighbour_stats, ["fingerprint"], row_id_col, "left"
    ).drop(row_id_col)
