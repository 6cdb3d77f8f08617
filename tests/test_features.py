"""Test hashed features and word vectors against pure Python reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from tarn.queries import features, ingest_sql
from tarn.session import create_small_dataframe
from tests import brute_force
from tests.brute_force import bucket_of
from tests.support import assert_same_rows, run_sql

SENTENCES = [
    *(["good", "film", "good", "plot", "rare"][: 2 + i % 4] for i in range(24)),
    *(["bad", "film"] for _ in range(7)),
    ["plot", "good", "film", "good"],
    ["unheard"],
    [],
]


@pytest.fixture
def sentences(spark):
    return create_small_dataframe(
        spark, list(enumerate(SENTENCES)), "id BIGINT, terms ARRAY<STRING>"
    )


def test_hash_matches_standard_murmur3():
    assert brute_force.murmur3(b"foo", 0) == -156908512
    assert brute_force.murmur3(b"Hello, world!", 1234) == 0xFAF6CDB3 - 2**32


def test_hashed_tfidf_weights(spark, tables):
    counts = {
        row["record_id"]: Counter(map(bucket_of, row["terms"]))
        for row in brute_force.read_documents(tables)
    }
    doc_freq = Counter(bucket for buckets in counts.values() for bucket in buckets)
    expected = [
        (
            record_id,
            bucket,
            tf,
            doc_freq[bucket],
            tf * math.log((len(counts) + 1) / (doc_freq[bucket] + 1)),
        )
        for record_id, buckets in counts.items()
        for bucket, tf in buckets.items()
    ]
    assert_same_rows(features.hashed_tfidf(spark, tables), expected)


def test_bucket_collisions(spark, tables):
    buckets = defaultdict(Counter)
    for row in brute_force.read_documents(tables):
        for term in row["terms"]:
            buckets[bucket_of(term)][term] += 1
    expected = [
        (bucket, 0, 0, None, None) for bucket in range(250) if bucket not in buckets
    ]
    for bucket, counts in buckets.items():
        top_term = max(sorted(counts), key=counts.get)
        expected.append(
            (
                bucket,
                len(counts),
                counts.total(),
                top_term,
                counts[top_term] / counts.total(),
            )
        )
    assert_same_rows(features.hash_bucket_collisions(spark, tables), expected)


def test_reads_feature_vectors_for_single_label(spark, tables):
    documents = brute_force.read_documents(tables)
    label_counts = Counter(row["sentiment"] for row in documents)
    second_label = sorted(
        label_counts, key=lambda label: (-label_counts[label], label)
    )[1]
    expected = []
    for row in documents:
        if row["sentiment"] == second_label:
            counts = Counter(sorted(map(bucket_of, row["terms"])))
            expected.append(
                (
                    row["record_id"],
                    second_label,
                    1.0,
                    list(counts),
                    list(counts.values()),
                )
            )
    assert_same_rows(features.feature_layer_read_by_label(spark, tables), expected)


def test_feature_tables_from_csv(spark, tables):
    stop_words = brute_force.stop_words(tables)
    _, records = run_sql(tables, ingest_sql.SINGLE_LINE_RECORDS)
    records = [
        row
        for row in records
        if row[2] is not None and row[3] in ("positive", "negative")
    ]
    counts = [
        Counter(map(bucket_of, brute_force.extract_terms(row[2], stop_words)))
        for row in records
    ]
    doc_freq = Counter(bucket for buckets in counts for bucket in buckets)
    majority_label = max(
        ["negative", "positive"], key=[row[3] for row in records].count
    )
    expected = [
        (
            *record[:2],
            float(record[3] != majority_label),
            len(buckets),
            float(buckets.total()),
            math.fsum(
                tf * math.log((len(records) + 1) / (doc_freq[b] + 1))
                for b, tf in buckets.items()
            ),
            250,
        )
        for record, buckets in zip(records, counts)
    ]
    result = features.review_features_job(spark, tables).collect()
    assert_same_rows([row[:7] for row in result], expected)
    assert all(0 <= row.w2v_min <= row.w2v_max <= 1 for row in result)


def test_word_vectors_cover_frequent_terms_and_capture_semantic_similarity(
    spark, sample_tables
):
    counts = Counter(
        term
        for row in brute_force.read_documents(sample_tables)
        for term in row["terms"]
    )
    result = features.word_vectors(spark, sample_tables).collect()
    assert_same_rows(
        [row[:2] for row in result], [item for item in counts.items() if item[1] >= 5]
    )

    unit_vectors = {
        row.term: np.array(row.embedding) / np.linalg.norm(row.embedding)
        for row in result
    }
    assert all(
        vector.shape == (250,) and np.isfinite(vector).all()
        for vector in unit_vectors.values()
    )
    positive_terms = ("good", "great", "superb")
    occupations = ("sailor", "teacher", "farmer")
    related_similarity = np.mean(
        [unit_vectors[a] @ unit_vectors[b] for a, b in combinations(positive_terms, 2)]
    )
    unrelated_similarity = np.mean(
        [
            unit_vectors[a] @ unit_vectors[b]
            for a, b in product(positive_terms, occupations)
        ]
    )
    assert related_similarity > unrelated_similarity + 0.1


def test_word_vectors_handle_edge_case_texts(spark, awkward_tables):
    counts = Counter(
        term
        for row in brute_force.read_documents(awkward_tables)
        for term in row["terms"]
    )
    result = features.word_vectors(spark, awkward_tables).collect()
    assert_same_rows(
        [row[:2] for row in result], [item for item in counts.items() if item[1] >= 5]
    )
    assert all(len(row.embedding) == 250 and any(row.embedding) for row in result)


def test_scaled_review_vectors(spark, awkward_tables):
    documents = {
        row["record_id"]: row["terms"]
        for row in brute_force.read_documents(awkward_tables)
    }
    counts = Counter(term for terms in documents.values() for term in terms)
    result = features.scaled_review_vectors(spark, awkward_tables).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [
            (record_id, len(terms), sum(counts[t] >= 5 for t in terms))
            for record_id, terms in documents.items()
        ],
    )
    matrix = np.array([row.features for row in result])
    assert (matrix.min(axis=0) == 0).all() and matrix.max() <= 1
    assert np.allclose(matrix.max(axis=0), 1, rtol=1e-12)
