"""Tests for M-tree top-k search against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerspark.llm.mtree import MTree
from ledgerspark.llm.top_k import quantize, top_inner_products
from tests.helpers import values


def generate_clustered_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.choice([-100, 100], (30, 16))
    return centroids[rng.integers(30, size=count)] + rng.integers(-3, 4, (count, 16))


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(2000, 1),
        np.random.default_rng(2).integers(-1, 2, (1500, 3)),
        np.random.default_rng(3).integers(-2, 3, (500, 4)) + 10**9,
        np.random.default_rng(4).integers(-9, 9, (900, 5)) ** 5,
        np.zeros((300, 2), np.int64),
    ],
    ids=["clusters", "ties", "beyond doubles", "uneven lengths", "all equal"],
)
def test_mtree_returns_top_inner_products_and_breaks_ties_by_smallest_id(vectors):
    ids = np.random.default_rng(0).permutation(len(vectors))
    result = MTree(ids, vectors, page_size=8).search(vectors[:60], k=7)
    for scores, top_ids, top_scores in zip(
        vectors[:60] @ vectors.T, result.ids, result.scores
    ):
        assert list(zip(-top_scores, top_ids)) == sorted(zip(-scores, ids))[:7]


def test_mtree_prunes_most_candidates_on_clustered_vectors():
    vectors = generate_clustered_vectors(8000, 5)
    result = MTree(np.arange(8000), vectors).search(vectors[:200], k=5)
    assert result.products_computed < 0.3 * 200 * 8000


def test_blockwise_search_matches_global_ranking_and_skips_invalid_vectors(spark):
    valid = dict(enumerate(generate_clustered_vectors(300, 6).tolist())) | {
        300: [1, 2],
        301: [3, 4],
        302: [],
        303: [],
    }
    valid |= dict.fromkeys(range(400, 500), valid[0])
    invalid = [(-1, None), (-2, [None] * 16), (-3, [2**40] * 16), (None, valid[0])]
    df = spark.createDataFrame(
        [*valid.items()] * 2 + invalid, "vec_id long, vector array<long>"
    )
    vectors_df = df.selectExpr("*", "'extra' AS score", "'extra' AS vector_block")
    result_df = top_inner_products(
        vectors_df.where("vec_id % 3 < 1"), vectors_df, 5, True, 40, 60
    )

    def exact_top_k(query: int) -> list[tuple]:
        candidates = (
            n for n in valid if n != query and len(valid[n]) == len(valid[query])
        )
        top_k = sorted((-np.dot(valid[query], valid[n]), n) for n in candidates)[:5]
        return [(query, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)]

    assert values(result_df) == [
        hit for query in valid if query % 3 == 0 for hit in exact_top_k(query)
    ]


def test_quantize_rounds_down_and_returns_null_for_invalid_components(spark):
    components = [0.5, -0.001, float("nan"), float("-inf"), 1e30, None]
    embeddings_df = spark.createDataFrame(
        [(components,), (None,)], "embedding array<float>"
    )
    result = values(embeddings_df.select(quantize("embedding", 64)))
    assert result == [(None,), ([32, -1, None, None, None, None],)]
