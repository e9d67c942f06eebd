"""Test top-k search against brute-force scoring of all pairs."""

import math
from random import Random

import numpy as np
import pytest

from tests.llm.support import make_df
from tests.support import collect_sorted_rows
from tidewell.llm import top_k


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id BIGINT, vector ARRAY<BIGINT>")


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in rows:
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in rows
        ]
        neighbors = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("spread", [1, 300, 10**9])
def test_search_matches_brute_force(wide_spark, spread):
    rng = Random(spread)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(vec_id % 7)])
        for vec_id in range(150)
    ]
    rows += [(vec_id, [spread, -spread]) for vec_id in range(-60, 0)]
    vectors = make_vectors_df(wide_spark, rows)
    assert collect_sorted_rows(
        top_k.search(vectors, vectors, 5, block_rows=64)
    ) == brute_force(rows, 5)


def test_terminates_early_when_no_remaining_candidate_can_qualify():
    candidates = np.random.default_rng(1).integers(0, 10, (1600, 4))
    candidates[[7, 300, 900]] += 100
    top_indices, scan_depths = top_k.select_top_k(
        np.array([[1, 2, 3, 4]]), candidates, 3
    )
    assert top_indices.tolist() == [[7, 300, 900]] and scan_depths[0] <= 100


def test_handles_invalid_and_duplicate_rows(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [0.0, 9.0]),
        (2, []),
    ]
    rows += [
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (7, [1e30]),
        (None, [1.0]),
    ]
    vectors = make_df(spark, rows, "vec_id BIGINT, raw ARRAY<FLOAT>")
    vectors = vectors.withColumn("vector", top_k.quantize("raw"))
    result = top_k.search(
        vectors.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)"), vectors, 5
    )
    assert collect_sorted_rows(result) == [(0, 1, 1, 128 * 256 - 256), (0, 2, 2, 0)]


def test_handles_empty_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_k.search(*inputs, 5).count()
        for inputs in [(single_row_df, empty_df), (empty_df, single_row_df)]
    ] == [0, 0]
