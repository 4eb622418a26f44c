"""Tests for the threshold-based top-k search against a brute-force all-pairs comparison."""

import math
import random

import pytest

from signalmill.llm.top_k_search import quantize, top_k_search
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def make_quantized_df(spark, rows):
    return quantize(
        with_clashing_columns(
            make_df(spark, rows, "vec_id long, embedding array<double>")
        )
    )


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(results)


def test_quantize_drops_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 0.0], [-math.inf]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (7, [0.5, -1e-9, 1 / 1024]),
        (8, []),
    ]
    assert collect_sorted_rows(make_quantized_df(spark, rows)) == [
        (7, [512, -1, 1]),
        (8, []),
    ]


@pytest.mark.parametrize("lists, block_rows", [(2, 10_000), (3, 50)])
def test_results_match_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark, lists, block_rows
):
    rng = random.Random(lists)
    embeddings = {
        vec_id: [rng.choice([rng.gauss(0, 1), 0.0, 1.0]) for _ in range(7)]
        for vec_id in range(-5, 600)
    }
    embeddings |= {vec_id: [3.0] * 7 for vec_id in range(0, 600, 3)}
    embeddings |= {
        10: [0.0] * 7,
        20: [],
        40: [-2.0, 1.0],
        50: [1e6 + 0.001] * 2,
        70: [1e6 + 0.002, -1.0] + [1.0] * 9,
    }
    vectors_df = make_quantized_df(
        spark, [*embeddings.items(), (10, embeddings[10]), (40, [-3.0])]
    )
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    result_df = top_k_search(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 4, lists, block_rows
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        quantized, [vec_id for vec_id in embeddings if vec_id % 5 == 0], 4
    )


def test_large_scores_are_exact_up_to_int64_limit(spark):
    vectors_df = make_quantized_df(
        spark,
        [
            (0, [1.0, 1.0]),
            (1, [2.0**40, 1 / 1024]),
            (2, [1e300, 1e300]),
            (3, [-1e300, -1e300]),
        ],
    )
    actual = collect_sorted_rows(
        top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, k=3),
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [(1, 2, 2**63 - 2), (2, 1, 2**60 + 1024), (3, 3, 2 - 2**63)]


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(0, [1.0]), (1, [-1.0])], [(0, 1, 1, -(2**20))])]
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows, expected):
    vectors_df = make_quantized_df(spark, rows)
    assert (
        collect_sorted_rows(top_k_search(vectors_df.filter("vec_id = 0"), vectors_df))
        == expected
    )
