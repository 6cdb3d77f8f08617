"""Test near-duplicate clustering against brute-force pairwise weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tarn.llm import near_duplicates, shingles
from tarn.llm.components import connected_components
from tarn.llm.near_duplicates import drop_near_duplicates, assign_duplicate_clusters
from tarn.llm.queries import near_duplicate_classes
from tarn.llm.weighted_sampling import weighted_minhash
from tarn.session import session_settings, create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_text_df,
    generate_words,
)
from tests.support import assert_same_rows, read_table_rows


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_clusters(texts_by_id):
    """Map each document ID to the smallest ID in its near-duplicate cluster."""
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(texts_by_id.items(), reverse=True)
    }
    term_freqs = {}
    for text, doc_id in min_id_by_text.items():
        tokens = re.findall(r"[^\W_]+", text.lower())
        starts = range(max(len(tokens) - 4, bool(tokens)))
        term_freqs[doc_id] = Counter(
            tuple(tokens[start : start + 5]) for start in starts
        )
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    idf = {
        s: math.sqrt(1 + math.log((1 + len(term_freqs)) / (1 + n)))
        for s, n in doc_freqs.items()
    }
    weights = {
        doc_id: {s: (1 + math.log(n)) * idf[s] for s, n in counts.items()}
        for doc_id, counts in term_freqs.items()
    }
    totals = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }

    edges = [
        (doc_id, min_id_by_text[text or ""]) for doc_id, text in texts_by_id.items()
    ]
    for (a, left), (b, right) in combinations(weights.items(), 2):
        intersection = sum(min(left[s], right[s]) for s in left.keys() & right.keys())
        if (
            intersection
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8
        ):
            edges.append((a, b))
    return find_connected_components(texts_by_id, edges)


def assert_clusters(actual, texts_by_id):
    expected = brute_force_clusters(texts_by_id)
    assert_same_rows(
        actual,
        [
            (doc_id, cluster_id, doc_id != cluster_id)
            for doc_id, cluster_id in expected.items()
        ],
    )
    return expected


def apply_random_edits(rng, tokens, n_edits):
    tokens = tokens.copy()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return tokens


@pytest.mark.parametrize("size", [1, 7, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**64, size, np.uint64)
    left, right = rng.uniform(0.2, 9, (2, size))
    collision_rate = np.mean(
        weighted_minhash(elements, left, 8_000)
        == weighted_minhash(elements, right, 8_000)
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collision_rate == pytest.approx(similarity, abs=0.02)


def test_clustering_handles_skew_transitive_matches_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 16)
    monkeypatch.setattr(shingles, "SHARD_SHINGLES", 4_000)
    rng = random.Random(16)
    base_tokens = generate_words(rng, 150)
    shared_prefix = generate_text(rng, 80)
    variants = [generate_words(rng, 150)]
    for _ in range(120):
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.randint(1, 4))
        )
    variants += [
        apply_random_edits(rng, base_tokens, rng.randint(0, 5)) for _ in range(100)
    ]
    texts = [" ".join(tokens) for tokens in variants]
    texts += [f"{shared_prefix} {generate_text(rng, 60)}" for _ in range(40)]
    texts += (
        [generate_text(rng, 30)] * 100
        + EDGE_CASE_TEXTS * 2
        + ["Ta, ko!", "ta ko", "ko ta"]
    )
    long_doc_tokens = generate_words(rng, 40_000)
    texts += [
        " ".join(long_doc_tokens),
        " ".join(apply_random_edits(rng, long_doc_tokens, 99)),
        " ".join(long_doc_tokens[:25_000]),
    ]
    rng.shuffle(texts)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = assign_duplicate_clusters(create_text_df(spark, texts))
    expected = assert_clusters(actual, dict(enumerate(texts)))
    assert sorted(Counter(expected.values()).values())[-2] > 40


def test_partial_aggregation_of_counts_preserves_sketches(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SHARD_SHINGLES", 400)
    rng = random.Random(20)
    shared_prefix = generate_text(rng, 80)
    suffixes = [generate_text(rng, 6) for _ in range(40)]
    texts = [f"{shared_prefix} {rng.choice(suffixes)} {doc_id}" for doc_id in range(60)]
    texts += [generate_text(rng, 30) for _ in range(60)] + EDGE_CASE_TEXTS[1:]

    def compute_sketches(blocks_per_group):
        monkeypatch.setattr(shingles, "LOT_BLOCKS", blocks_per_group)
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
        ):
            docs = create_text_df(spark, texts).toDF("id", "text")
            return sorted(
                shingles.sketches(docs, shingles.SimilarityConfig()).collect()
            )

    baseline = compute_sketches(blocks_per_group=1_000)
    assert len(baseline) == 60
    assert compute_sketches(blocks_per_group=3) == baseline


def test_clusters_duplicates_that_do_not_match_bucket_pivot(spark):
    rng = random.Random(17)
    shared_tokens = generate_words(rng, 100)
    variants = [shared_tokens + generate_words(rng, 40) for _ in range(6)]
    texts = [
        separator.join(variant) for variant in variants for separator in (" ", ", ")
    ]
    # With one MinHash sample, most texts share a bucket; those with identical shingles always do.
    coarse_config = shingles.SimilarityConfig(n_bands=1, band_size=1)
    actual = assign_duplicate_clusters(
        create_text_df(spark, texts), similarity=coarse_config
    )
    assert_same_rows(
        actual,
        [
            (doc_id, doc_id - doc_id % 2, doc_id % 2 == 1)
            for doc_id in range(len(texts))
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(18)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (3, text_a),
        (3, text_a),
        (5, f"{text_a} more"),
        (None, text_a),
        (7, None),
        (8, ""),
    ]
    rows += [(10, text_b), (11, text_b), (11, text_c), (12, text_c)]
    conflicting_columns = dict.fromkeys(["id", "component", "_place"], lit(1))
    docs = create_small_dataframe(spark, rows, "doc_id LONG, text STRING").withColumns(
        conflicting_columns
    )
    expected = [(3, text_a), (None, text_a), (7, None), (10, text_b)]
    assert_same_rows(drop_near_duplicates(docs), [(*row, 1, 1, 1) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert assign_duplicate_clusters(create_text_df(spark, [])).collect() == []


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(19)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (5_000, 5_000),
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "left LONG, right LONG")
    )
    assert_same_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_clusters_match_brute_force_on_sample_data(spark, small_tables):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_tables, "documents")
    }
    assert_clusters(near_duplicate_classes(spark, small_tables), texts_by_id)
