"""Tests that KD-tree search matches brute-force search, including tie-breaking."""

from dataclasses import replace

import numpy as np
import pytest

from faultcast.llm.kd_search import EUCLIDEAN, INNER_PRODUCT, KDTree, exact_top_k
from faultcast.llm.vector_shards import Tile
from tests.llm.samples import vectors

SCORE_FUNCTIONS = {
    INNER_PRODUCT: lambda a, b: a @ b,
    EUCLIDEAN: lambda a, b: -((a - b) ** 2).sum(),
}


def brute_force_top_k(
    points: np.ndarray, query_ids: range, k: int, measure
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in range(len(points)) if vec_id != query_id)
        ranked = sorted(
            (-SCORE_FUNCTIONS[measure](points[query_id], points[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("measure", "element"), [(INNER_PRODUCT, "long"), (EUCLIDEAN, "double")]
)
def test_matches_brute_force_across_shards_and_blocks(spark, measure, element):
    points = np.random.default_rng(0).integers(-3, 4, (600, 4))
    points[::3] = points[0]
    vectors_df = vectors(spark, enumerate(points.tolist()), element)
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        measure,
        shard_rows=150,
        block_rows=12,
        leaf_rows=4,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        points, range(0, 600, 20), 5, measure
    )


def test_handles_duplicate_ids_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0]),
        (0, [1.0, 0]),
        (1, [2.0, 0]),
        (1, [2.0, 0]),
        (2, [0.0, 0]),
        (3, [-1.0, 9]),
        (4, [5.0]),
    ]
    rows += [
        (None, [9.0, 9]),
        (5, None),
        (6, []),
        (7, [9.0, None]),
        (8, [np.nan, 1]),
        (9, [np.inf, 1]),
    ]
    vectors_df = vectors(spark, rows)
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id NOT IN (1, 2, 3) OR vec_id IS NULL"),
        5,
        shard_rows=2,
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2),
        (0, 2, 1, 2),
        (0, 3, 2, 0),
        (0, 4, 3, -1),
    ]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = vectors(
        spark, [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1])], "long"
    )
    assert exact_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 1).collect() == [
        (0, 1, 2, 2**60 + 1)
    ]


def test_empty_input_returns_no_neighbours(spark):
    non_empty_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        exact_top_k(empty_df, non_empty_df, 3).collect()
        == exact_top_k(non_empty_df, empty_df, 3).collect()
        == []
    )


def test_bounding_boxes_and_propagated_thresholds_prune_most_leaves():
    points = np.random.default_rng(1).normal(size=(4096, 3))
    tree = KDTree(points, leaf_rows=16)
    scan_counts = []
    tile = Tile(np.arange(4096), points, np.arange(20), points[:20], None)

    def score_spy(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        scores = EUCLIDEAN.score(queries, candidates)
        scan_counts.append(scores.size * (scores.ndim == 2))
        return scores

    thresholds = np.full(20, -np.inf)
    hits = tree.search(
        tile, np.arange(20), thresholds, 3, replace(EUCLIDEAN, score=score_spy)
    )
    expected = brute_force_top_k(points, range(20), 3, EUCLIDEAN)
    assert (
        hits.rows.tolist() == [row for _, _, row, _ in expected]
        and sum(scan_counts) < 0.03 * 20 * 4096
    )
    assert thresholds == pytest.approx(
        [score for _, rank, _, score in expected if rank == 3]
    )
    scan_counts.clear()
    far_shard = KDTree(points + 100, leaf_rows=16)
    assert not len(
        far_shard.search(
            tile, np.arange(20), thresholds, 3, replace(EUCLIDEAN, score=score_spy)
        ).rows
    )
    assert sum(scan_counts) == 0
