"""Exact top-k search with one KD-tree per shard.

Each query traverses a tree best-first, ordered by the score upper bound of each node's bounding box, and stops
when no frontier node can reach its current k-th best score. All queries search one shard first and use their
k-th score there as the initial threshold for the other shards. Pruning is effective on low-dimensional or clustered
vectors. On uniformly distributed high-dimensional vectors nearly every leaf is visited, as in any exact search.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from faultcast.llm.batches import lengths_to_offsets, count_values
from faultcast.llm.vector_shards import (
    QUERY_KEY,
    Hits,
    Tile,
    VectorShards,
    as_queries,
    ranked,
    filter_valid_vectors,
)
from faultcast.storage import materialize, store_with_metrics

_QUERIES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity ``score`` over the last axis (higher is closer); ``peak`` finds the box point that maximizes it."""

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    peak: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _dot(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", queries, points)


def _negated_square_distance(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    diffs = queries - points
    return 0 - _dot(diffs, diffs)


INNER_PRODUCT = SimilarityMeasure(
    _dot, lambda queries, low, high: np.where(queries > 0, high, low)
)
EUCLIDEAN = SimilarityMeasure(_negated_square_distance, np.clip)


def _lowest(dtype: np.dtype) -> float:
    return -np.inf if dtype.kind == "f" else np.iinfo(dtype).min


class KDTree:
    """An array-backed complete binary tree, where the root is node 1 and node i has children 2i and 2i + 1.

    Each node splits at the median of its widest dimension and stores the minimum bounding box of its points.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.first_leaf = 1 << max(
            math.ceil(math.log2(len(points) / max(leaf_rows, 2))), 0
        )
        self.low, self.high = np.zeros(
            (2, 2 * self.first_leaf, points.shape[1]), points.dtype
        )
        self.leaves = {}
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, 2 * self.first_leaf):
            rows = rows_by_node.pop(node)
            node_points = points[rows]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node >= self.first_leaf:
                self.leaves[node] = rows, node_points
            else:
                mid = len(rows) // 2
                order = np.argpartition(
                    node_points[:, np.argmax(self.high[node] - self.low[node])], mid
                )
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[order[:mid]],
                    rows[order[mid:]],
                )

    def search(
        self,
        tile: Tile,
        query_indices: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        measure: SimilarityMeasure,
    ) -> Hits:
        """Return the top k rows scoring at least ``thresholds`` for the tile's queries at ``query_indices``.

        ``thresholds`` is raised in place during the search. Queries advance in lockstep, each expanding its node
        with the highest upper bound. A node that can only tie is still expanded, as it may contain a smaller id.
        """
        queries = tile.query_vectors
        closed = _lowest(self.low.dtype)

        def compute_upper_bound(
            indices: np.ndarray, nodes: np.ndarray | int
        ) -> np.ndarray:
            return measure.score(
                queries[indices],
                measure.peak(queries[indices], self.low[nodes], self.high[nodes]),
            )

        frontier = np.full((len(query_indices), len(self.low)), closed)
        frontier[:, 1] = compute_upper_bound(query_indices, 1)
        top_hits = Hits(query_indices[:0], query_indices[:0], thresholds[:0])
        while True:
            nodes = frontier.argmax(axis=1)
            upper_bounds = frontier[np.arange(len(query_indices)), nodes]
            active = (upper_bounds > closed) & (
                upper_bounds >= thresholds[query_indices]
            )
            if not active.any():
                return top_hits
            if not active.all():
                query_indices, nodes, frontier = (
                    query_indices[active],
                    nodes[active],
                    frontier[active],
                )
            frontier[np.arange(len(query_indices)), nodes] = closed
            internal = np.flatnonzero(nodes < self.first_leaf)
            for children in (2 * nodes[internal], 2 * nodes[internal] + 1):
                frontier[internal, children] = compute_upper_bound(
                    query_indices[internal], children
                )

            candidates = [top_hits]
            queries_by_node = query_indices[np.argsort(nodes)]
            expanded, query_counts = count_values(nodes)
            for node, (start, end) in zip(
                expanded.tolist(),
                pairwise(lengths_to_offsets(query_counts).tolist()),
                strict=True,
            ):
                if node >= self.first_leaf:
                    candidates.append(
                        self._scan(
                            node, tile, queries_by_node[start:end], thresholds, measure
                        )
                    )
            top_hits = Hits.best(candidates, k)
            kth = (
                np.flatnonzero(
                    top_hits.queries[k - 1 :]
                    == top_hits.queries[: max(len(top_hits.queries) - k + 1, 0)]
                )
                + k
                - 1
            )
            thresholds[top_hits.queries[kth]] = top_hits.scores[kth]

    def _scan(
        self,
        leaf: int,
        tile: Tile,
        query_indices: np.ndarray,
        thresholds: np.ndarray,
        measure: SimilarityMeasure,
    ) -> Hits:
        rows, points = self.leaves[leaf]
        scores = measure.score(tile.query_vectors[query_indices, None], points)
        i, j = np.nonzero(
            (scores >= thresholds[query_indices, None])
            & (tile.query_ids[query_indices, None] != tile.ids[rows])
        )
        return Hits(query_indices[i], rows[j], scores[i, j])


def _search_tile(
    k: int, measure: SimilarityMeasure, leaf_rows: int, tile: Tile
) -> dict:
    tree = KDTree(tile.vectors, leaf_rows)
    thresholds = (
        tile.queries["bar"].fill_null(_lowest(tile.vectors.dtype)).to_numpy().copy()
    )
    batches = np.array_split(
        np.arange(len(thresholds)), math.ceil(len(thresholds) / _QUERIES_PER_BATCH)
    )
    return tile.result(
        Hits.best(
            [tree.search(tile, batch, thresholds, k, measure) for batch in batches], k
        )
    )


def exact_top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    measure: SimilarityMeasure = INNER_PRODUCT,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return the top ``k`` items for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. If both embeddings are integral,
    scores are exact integers and must fit in 64 bits; otherwise they are doubles. ``EUCLIDEAN`` scores by the
    negated squared distance.

    A query never matches an item with the same id or a different dimension, so it may get fewer than ``k`` rows.
    Ties are broken by the smaller id. Rows with a null id, or a vector that is null, empty or contains a null or
    non-finite value, are ignored. Duplicate items count separately, while queries are deduplicated.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (items, queries)
    )
    element_type = "long" if is_integral else "double"
    collection = VectorShards(
        filter_valid_vectors(items, element_type), shard_rows, block_rows
    )
    valid_queries, (n_queries,) = store_with_metrics(
        as_queries(filter_valid_vectors(queries, element_type)), "count(*)"
    )
    search_tile = partial(_search_tile, k, measure, leaf_rows)

    def search_shards(queries_with_thresholds: DataFrame, shards: range) -> DataFrame:
        return collection.search(
            queries_with_thresholds,
            n_queries,
            shards,
            search_tile,
            f"score {element_type}",
        )

    hits = search_shards(
        valid_queries.selectExpr("*", f"cast(NULL AS {element_type}) AS bar"),
        collection.shards[:1],
    )
    if other_shards := collection.shards[1:]:
        initial_hits = materialize(ranked(hits, k))
        thresholds = initial_hits.filter(f"rank = {k}").selectExpr(
            *QUERY_KEY, "score AS bar"
        )
        hits = initial_hits.drop("rank").union(
            search_shards(
                valid_queries.join(thresholds, QUERY_KEY, "left"), other_shards
            )
        )
    return ranked(hits, k).select("query_id", "rank", "vec_id", "score")
