"""Test bit-sliced arithmetic and top-k search against plain integer arithmetic."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tarn.llm import bit_slices
from tarn.llm.queries import top_inner_products
from tarn.llm.queries_sql import TOP_INNER_PRODUCTS
from tarn.llm.top_k import BitSlicedIndex
from tarn.session import create_small_dataframe
from tests.support import assert_matches_sql, assert_same_rows

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, query_vector in quantized.items():
        negated_scores = [
            (-sum(q * x for q, x in zip(query_vector, candidate)), vec_id)
            for vec_id, candidate in quantized.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(negated_scores)[:k], start=1
        ):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("seed", range(20))
def test_bit_sliced_sums_and_top_k_match_numpy(seed):
    rng = np.random.default_rng(seed)
    n_rows, n_dims, value_bound, k = rng.integers(1, [300, 12, 40, 30])
    values = rng.integers(0, value_bound, (n_dims, n_rows))
    weights = rng.integers(-value_bound, value_bound, (5, n_dims))
    eligible = rng.random((5, n_rows)) < 0.9
    sums, offsets = bit_slices.weighted_sums(bit_slices.to_bit_slices(values), weights)
    queries, rows = bit_slices.top_k_rows(sums, bit_slices.to_bitmap(eligible), k)

    scores = weights @ values
    decoded_scores = bit_slices.values_at(sums, queries, rows) + offsets[queries]
    assert (decoded_scores == scores[queries, rows]).all()
    for query in range(5):
        ranked = [
            row
            for row in np.argsort(-scores[query], kind="stable")
            if eligible[query, row]
        ]
        assert rows[queries == query].tolist() == sorted(ranked[:k])


@pytest.mark.parametrize("k", [3, 500])
def test_multi_block_search_handles_ties_and_edge_case_vectors(spark, k):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.uniform(-0.05, 0.05) for _ in range(4)])
        for vec_id in range(-20, 70)
    ]
    rows += [(vec_id, [0.5, -0.5, 0.0, 1e4]) for vec_id in range(100, 145)]
    edge_cases = [
        None,
        [],
        [1.0],
        [0.1] * 9,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-0.0, -1e-9],
    ]
    rows += [*enumerate(edge_cases, start=200), (None, [1.0]), *rows[:5]]
    vectors = create_small_dataframe(spark, rows, VECTOR_SCHEMA).withColumns(
        {"id": lit(0), "block": lit("x")}
    )
    actual = BitSlicedIndex.build(vectors, block_rows=40).search(
        vectors, k, block_queries=50
    )
    assert_same_rows(actual, brute_force_top_k(rows, k))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(1, None)]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    assert BitSlicedIndex.build(vectors).search(vectors, 5).collect() == []


def test_external_query_can_match_same_id_when_skip_own_is_false(spark):
    index = BitSlicedIndex.build(
        create_small_dataframe(spark, [(1, [2.0]), (2, [1.0])], VECTOR_SCHEMA), scale=1
    )
    actual = index.search(
        create_small_dataframe(spark, [(1, [3.0, 9.0])], VECTOR_SCHEMA),
        5,
        skip_own=False,
    )
    assert_same_rows(actual, [(1, 1, 1, 6), (1, 2, 2, 3)])


def test_rejects_scores_that_overflow_int64(spark):
    vectors = create_small_dataframe(spark, [(1, [1e12]), (2, [1e12])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="smaller scale"):
        BitSlicedIndex.build(vectors).search(vectors, 1).collect()


def test_top_inner_products_match_sql_on_sample_data(spark, sample_tables):
    assert_matches_sql(
        top_inner_products(spark, sample_tables), sample_tables, TOP_INNER_PRODUCTS
    )
