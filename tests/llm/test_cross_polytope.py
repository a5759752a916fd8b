"""Test cross-polytope LSH against brute-force search."""

from functools import reduce

import numpy as np
import pytest

from faultcast.llm.bucket_cells import BucketCells
from faultcast.llm.cross_polytope import (
    CosineIndex,
    CrossPolytopeHash,
    hadamard_transform,
)
from faultcast.session import create_local_df
from tests.llm.samples import vectors

RNG = np.random.default_rng(2)
SCATTERED_VECTORS = RNG.normal(size=(1500, 40)) * RNG.uniform(0.1, 10, (1500, 1))
CLUSTERED_VECTORS = np.repeat(RNG.normal(size=(150, 40)), 10, axis=0) + RNG.normal(
    0, 0.3, (1500, 40)
)


def test_fast_hadamard_transform_matches_matrix_product():
    values = RNG.normal(size=(32, 3, 2))
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 5)
    np.testing.assert_allclose(
        hadamard_transform(values.copy()), np.tensordot(matrix, values, 1), atol=1e-12
    )


def test_rotations_preserve_angles_and_are_independent_of_batch_position():
    hasher = CrossPolytopeHash(3)
    alignments = hasher.alignments(SCATTERED_VECTORS[:9])
    unit_a, unit_b = SCATTERED_VECTORS[:2] / np.linalg.norm(
        SCATTERED_VECTORS[:2], axis=1, keepdims=True
    )
    np.testing.assert_allclose(
        (alignments[0] * alignments[1]).sum(axis=2) / 2, unit_a @ unit_b, atol=1e-5
    )
    np.testing.assert_array_equal(
        alignments[4], hasher.alignments(SCATTERED_VECTORS[4:5])[0]
    )


def test_probes_are_ranked_by_alignment_and_find_neighbours_at_predicted_depth():
    hasher = CrossPolytopeHash(4)
    query = SCATTERED_VECTORS[0]
    (alignments,), buckets = hasher.alignments(query[None]), hasher.buckets(
        SCATTERED_VECTORS[:30]
    )
    assert hasher.probes(alignments, 1).tolist() == buckets[0].tolist()
    bucket_scores = (alignments[:, 0, :, None] + alignments[:, 1, None, :]).reshape(
        4, -1
    )
    top_buckets = (
        np.argsort(-bucket_scores)[:, :50]
        + np.arange(4)[:, None] * bucket_scores.shape[1]
    )
    assert set(hasher.probes(alignments, 50)) == set(top_buckets.ravel())
    for depth, neighbour_buckets in zip(
        hasher.probes_needed(query, SCATTERED_VECTORS[:30]), buckets, strict=True
    ):
        assert set(neighbour_buckets) & set(hasher.probes(alignments, depth))


@pytest.mark.parametrize(
    ("points", "most_candidates"), [(SCATTERED_VECTORS, 0.8), (CLUSTERED_VECTORS, 0.05)]
)
def test_achieves_high_recall_without_exhaustive_search(spark, points, most_candidates):
    vectors_df = vectors(spark, enumerate(points.tolist()))
    index = CosineIndex(vectors_df, shard_rows=600, block_rows=100)
    n_probes = index.probes_for(0.97, 5, sample_rows=100)
    actual = (
        index.nearest(vectors_df.where("vec_id % 10 = 0"), 5, n_probes)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 10)
        for vec_id in np.argsort(-similarities[query_id])[1:6]
    }
    assert (
        len(expected & set(zip(actual.query_id, actual.vec_id, strict=True)))
        >= 0.9 * len(expected)
        == 0.9 * len(actual)
    )
    np.testing.assert_allclose(
        actual.score, similarities[actual.query_id, actual.vec_id], atol=1e-14
    )
    assert actual.groupby("query_id").score.is_monotonic_decreasing.all()
    probed_buckets = index.hashing.probes(
        index.hashing.alignments(points[:1])[0], n_probes
    )
    assert (
        np.isin(index.hashing.buckets(points), probed_buckets).any(axis=1).mean()
        < most_candidates
    )


def test_search_returns_top_k_from_probed_buckets_regardless_of_sharding(tight):
    points = np.vstack(
        [SCATTERED_VECTORS[:200], np.tile(SCATTERED_VECTORS[0], (100, 1))]
    )
    hasher = CrossPolytopeHash(4)
    vectors_df = vectors(tight, enumerate(points.tolist()))
    neighbours_df = CosineIndex(
        vectors_df, hasher, shard_rows=30, block_rows=8
    ).nearest(vectors_df.where("vec_id % 10 = 0"), 3, 2000)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    buckets = hasher.buckets(points)
    expected = []
    for query_id, probed_buckets in zip(
        range(0, 300, 10), hasher.probed_buckets(points[::10], 2000), strict=True
    ):
        candidates = set(
            np.flatnonzero(np.isin(buckets, probed_buckets).any(axis=1)).tolist()
        ) - {query_id}
        top_k = sorted(
            (-round(unit_vectors[vec_id] @ unit_vectors[query_id], 12), vec_id)
            for vec_id in candidates
        )[:3]
        expected += [
            (query_id, rank, vec_id) for rank, (_, vec_id) in enumerate(top_k, 1)
        ]
    assert sorted(neighbours_df.drop("score").collect()) == expected


def test_splits_skewed_bucket_and_routes_queries_only_to_matching_cells(spark):
    items_df = spark.range(3000).selectExpr(
        "xxhash64(id) AS lot", "2 AS width", "array(greatest(id, 999)) AS buckets"
    )
    cells = BucketCells(items_df, cell_rows=100)
    cell_sizes = dict(cells.members().groupBy("cell").count().collect())
    assert sum(cell_sizes.values()) == 3000 and max(cell_sizes.values()) < 150
    probes = [
        (0, 0, 2, [999]),
        (1, 0, 2, [1500, 1501, 2999, 7]),
        (2, 0, 2, [7]),
        (3, 0, 5, [999]),
    ]
    routed_df = cells.visits(
        create_local_df(
            spark, probes, "query_id long, variant long, width int, buckets array<long>"
        )
    )
    actual = sorted(
        (row.query_id, row.cell, sorted(row.buckets)) for row in routed_df.collect()
    )
    assert actual == [
        *[(0, cell, [999]) for cell in range(10)],
        (1, 15, [1500, 1501]),
        (1, 29, [2999]),
    ]


def test_duplicate_vectors_do_not_dominate_calibration_sample(spark):
    vectors_df = vectors(spark, enumerate(SCATTERED_VECTORS[:100].tolist())).select(
        "vec_id", "embedding"
    )
    duplicates_df = spark.range(100, 20_100).selectExpr("id", "array_repeat(1D, 40)")
    assert (
        CosineIndex(vectors_df.union(duplicates_df)).probes_for(0.9, 5, sample_rows=20)
        > 20
    )


def test_handles_edge_case_rows_and_neighbours_outside_probed_buckets(spark):
    rows = [
        (0, [1.0, 0]),
        (0, [1.0, 0]),
        (2, [1e300, 0]),
        (1, [1e-300, 0]),
        (3, [-1.0, 0]),
        (3, [-1.0, 0]),
    ]
    rows += [
        (4, [0.0, 0]),
        (None, [1.0, 0]),
        (5, None),
        (6, []),
        (7, [1.0, None]),
        (8, [np.nan, 1]),
        (9, [7.0]),
    ]
    vectors_df = vectors(spark, rows)
    index = CosineIndex(vectors_df)
    assert index.probes_for(0.5, 5) >= 1
    neighbours_df = index.nearest(
        vectors_df.where("vec_id NOT IN (1, 2, 3) OR vec_id IS NULL"), 5, n_probes=1
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (0, 3, 3, -1),
        (0, 4, 3, -1),
    ]


def test_empty_inputs_return_no_rows(spark):
    index = CosineIndex(vectors(spark, []))
    assert (
        index.nearest(
            vectors(spark, [(1, [1.0])]), 5, index.probes_for(0.9, 5)
        ).collect()
        == []
    )
    assert index.nearest(vectors(spark, []), 5, 1).collect() == []
