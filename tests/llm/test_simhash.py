"""Test SimHash fingerprints and Hamming radius search against brute-force implementations."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from tarn.llm import simhash
from tarn.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PYTHON_PLAN_NODES,
    collect_sorted,
    generate_text,
    create_text_df,
    generate_words,
)
from tests.support import assert_same_rows, get_physical_plan

FINGERPRINT_SCHEMA = "doc_id LONG, fingerprint LONG"


def to_signed_int64(unsigned):
    return unsigned - (unsigned >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    tokens = (text or "").lower().encode().split()
    bit_sums = [0] * 64
    for start in range(max(len(tokens) - 1, 1)):
        term, term_hash = tokens[start : start + 2], 42
        for token in term:
            term_hash = xxhash.xxh64_intdigest(token, term_hash)
        weight = min(sum(map(len, term)), simhash.MAX_TERM_WEIGHT)
        bit_sums = [
            bit_sums[bit] + (weight if term_hash >> bit & 1 else -weight)
            for bit in range(64)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def generate_clustered_fingerprints(seed):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(250)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def test_fingerprints_handle_edge_cases_duplicates_and_column_conflicts(spark):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab cd ef",
        " Ab\tCD  ef\n",
        generate_text(rng, 40),
        generate_text(rng, 30_000),
    ]
    docs = create_text_df(spark, texts).withColumns(
        dict.fromkeys(["hash", "words", "keys"], lit(1))
    )
    null_id_docs = docs.filter("text = 'a'").withColumn(
        "doc_id", lit(None).cast("long")
    )
    fingerprints = simhash.fingerprints(docs.union(docs).union(null_id_docs))
    assert_same_rows(
        fingerprints, [*enumerate(map(fingerprint, texts)), (None, fingerprint("a"))]
    )
    assert not any(
        node in get_physical_plan(fingerprints) for node in PYTHON_PLAN_NODES
    )


def test_small_edit_yields_small_hamming_distance(spark):
    rng = random.Random(10)
    tokens = generate_words(rng, 2_000)
    texts = [
        " ".join(tokens),
        " ".join([*tokens[:-3], "edit"]),
        generate_text(rng, 2_000),
    ]
    fingerprints = simhash.fingerprints(create_text_df(spark, texts))
    original, edited, unrelated = (
        row.fingerprint for row in collect_sorted(fingerprints)
    )
    assert (
        hamming_distance(original, edited) <= 3
        and hamming_distance(original, unrelated) > 16
    )


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 6), (5, 7), (0, 1)])
def test_returns_each_pair_within_radius_exactly_once(
    spark, monkeypatch, radius, n_blocks
):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    values = generate_clustered_fingerprints(radius)
    fingerprints = create_small_dataframe(
        spark, enumerate([*values, None]), FINGERPRINT_SCHEMA
    )
    pairs = (
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(values)), 2)
    )
    actual = simhash.near_pairs(fingerprints, radius, n_blocks)
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= radius])


def test_neighbour_counts_include_duplicate_fingerprints(spark):
    values = generate_clustered_fingerprints(11)
    fingerprints = create_small_dataframe(
        spark, enumerate([*values, None]), FINGERPRINT_SCHEMA
    ).withColumn("n_near", lit("x"))
    neighbour_ids = [
        [
            doc_id
            for doc_id, other in enumerate(values)
            if hamming_distance(value, other) <= 3
        ]
        for value in values
    ]
    actual = [
        (row.n_near, row.first_near)
        for row in collect_sorted(simhash.with_neighbours(fingerprints))
    ]
    assert actual == [*((len(ids) - 1, ids[0]) for ids in neighbour_ids), (None, None)]


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.with_neighbours(
            simhash.fingerprints(create_text_df(spark, []))
        ).collect()
        == []
    )


def test_radius_must_be_less_than_block_count():
    with pytest.raises(ValueError, match="below the number of blocks"):
        simhash.table_masks(6, 6)
