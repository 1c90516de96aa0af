"""Tests that vector search matches brute force while reading few exact vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewloom.llm import vector_search
from reviewloom.llm.vector_search import ApproximationFile
from tests.builders import make_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, is_query, k):
    vectors = [
        (vec_id, tuple(math.floor(64 * x) for x in embedding))
        for vec_id, embedding in rows
    ]
    expected = []
    for query_id, query in {row for row in vectors if is_query(row[0])}:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(expected)


def search(spark, rows, k, **index_options):
    embeddings_df = make_df(spark, rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(("vector", "file"), F.lit(0))
    )
    vectors_df = vector_search.quantize_embeddings(embeddings_df)
    index = vector_search.build_index(vectors_df, **index_options)
    top_k_df = vector_search.top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), index, k, 16
    )
    return sorted(map(tuple, top_k_df.collect()))


@pytest.mark.parametrize("cell_bits", [1, 5])
def test_results_match_brute_force_with_ties_and_edge_cases(spark, cell_bits):
    rng = random.Random(15)
    rows = [(n, [rng.gauss(0, 0.2) for _ in range(8)]) for n in range(-20, 180)]
    rows += [(n, [0.3] * 8) for n in range(180, 280)]
    rows += [
        (300, []),
        (310, [0.0] * 8),
        (320, [1.0, -1.0]),
        (330, [0.1] * 12),
        rows[0],
        rows[1],
    ]
    rows += [
        (340, [1e7 + 1 / 64] * 8),
        (341, [1e7] * 8),
        (342, [1e7] * 7 + [1e7 + 1 / 64]),
    ]
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
    ]
    invalid_rows += [(440, [1e300]), (None, [1.0] * 8)]
    actual = search(
        spark, rows + invalid_rows, 7, cell_bits=cell_bits, file_vectors=100
    )
    assert actual == brute_force_knn(rows, lambda vec_id: vec_id % 10 == 0, 7)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [])]])
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    assert search(spark, rows, 20) == brute_force_knn(
        rows, lambda vec_id: vec_id == 0, 20
    )


def test_score_bounds_prune_most_exact_vector_reads():
    vectors = np.floor(np.random.default_rng(16).normal(0, 8, (5_000, 64))).astype(
        np.int64
    )
    approximation_file = ApproximationFile.of(
        np.arange(5_000), vectors, vector_search.CELL_BITS
    )
    result = approximation_file.search(np.full(50, -1), vectors[:50], k=20)
    expected_scores = -np.sort(-(vectors[:50] @ vectors.T))[:, :20]
    assert np.array_equal(result.scores, expected_scores.ravel())
    assert result.vectors_read < 0.03 * 50 * 5_000
