"""Approximate cosine nearest neighbours using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash rotates a unit vector with three rounds of random sign flips and a fast Hadamard transform, then returns
the nearest signed axis. A bucket in a table is a pair of these hashes. A query probes its best-aligned buckets
in every table, and the candidates are reranked by exact cosine similarity. Each vector is hashed once,
and a query is sent only to the tasks that hold its buckets (see :mod:`faultcast.llm.bucket_cells`).

The number of probes needed depends on how much closer neighbours are than other vectors, so it is calibrated:
a brute-force search for a sample of the indexed rows shows how many probes reach their true neighbours.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faultcast.functions.sql import aggregate
from faultcast.llm.batches import (
    map_batches,
    lengths_to_segment_ids,
    concat_ranges,
    count_values,
)
from faultcast.llm.bucket_cells import BucketCells
from faultcast.llm.sampling import bounded_sample
from faultcast.llm.vector_shards import (
    QUERY_KEY,
    Hits,
    Tile,
    VectorShards,
    as_queries,
    ranked,
    filter_valid_vectors,
)
from faultcast.operators.vectors import as_matrix
from faultcast.storage import materialize, store_with_metrics

_ROUNDS = 3
_MIN_DIMENSION = 16
_VALUES_PER_BATCH = 1 << 17
# Probe count multiplier for retrying queries whose first pass found too few items.
_DEPTH_FACTOR = 8
_CANDIDATE_SCHEMA = "query_id long, variant long, vec_id long, score double, lot long"


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform along the first axis. Overwrites the input."""
    buffer = np.empty_like(values)
    for level in range(len(values).bit_length() - 1):
        pairs = values.reshape(1 << level, 2, -1)
        output = buffer.reshape(1 << level, 2, -1)
        np.add(pairs[:, 0], pairs[:, 1], out=output[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=output[:, 1])
        values, buffer = buffer, values
    return values


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors scaled to a magnitude near 1, and their norms. Power-of-two scaling preserves cosines exactly."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt(np.einsum("nd,nd->n", scaled, scaled))


@dataclass(frozen=True)
class CrossPolytopeHash:
    """``n_tables`` pairs of pseudo-random rotations, derived from the seed so they are identical across tasks."""

    n_tables: int = 24
    seed: int = 0

    def alignments(self, vectors: np.ndarray) -> np.ndarray:
        """Return cosines between rotated vectors and signed axes, indexed by (vector, table, rotation, axis)."""
        scaled, norms = _rescale_vectors(vectors)
        padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), _MIN_DIMENSION)
        signs = np.random.default_rng(self.seed).choice(
            [-1, 1], (_ROUNDS, padded_dim, 2 * self.n_tables, 1)
        )
        rotated = np.zeros((padded_dim, 1, len(vectors)), np.float32)
        rotated[: vectors.shape[1], 0] = scaled.T / norms
        for flips in (signs / math.sqrt(padded_dim)).astype(np.float32):
            rotated = hadamard_transform(rotated * flips)
        rotated = np.ascontiguousarray(rotated.T).reshape(
            len(vectors), self.n_tables, 2, padded_dim
        )
        return np.concatenate([rotated, -rotated], axis=3)

    def _bucket(
        self, first_axis: np.ndarray, second_axis: np.ndarray, n_axes: int
    ) -> np.ndarray:
        """Encode a table index (the second-to-last dimension) and a pair of signed axes as a bucket id."""
        return (
            np.arange(self.n_tables)[:, None] * n_axes + first_axis
        ) * n_axes + second_axis

    def lots(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split vectors into batches whose rotations fit in the CPU cache."""
        batch_size = max(_VALUES_PER_BATCH // (self.n_tables * vectors.shape[1]), 1)
        return [
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        ]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        bucket_ids = []
        for alignments in map(self.alignments, self.lots(vectors)):
            nearest_axes = alignments.argmax(axis=3)
            bucket_ids.append(
                self._bucket(
                    nearest_axes[..., :1], nearest_axes[..., 1:], alignments.shape[3]
                )[..., 0]
            )
        return np.concatenate(bucket_ids)

    def probes(self, alignments: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` buckets per table for one query, by summed alignment."""
        n_axes = alignments.shape[2]
        axes = np.argsort(-alignments, axis=2)
        scores = np.take_along_axis(alignments, axes, axis=2)
        # The pair of the i-th and j-th best axes is dominated by i * j - 1 others, so most pairs can be pruned.
        pairs_per_axis = np.minimum(
            n_probes // np.arange(1, min(n_probes, n_axes) + 1), n_axes
        )
        i = lengths_to_segment_ids(pairs_per_axis)
        j = concat_ranges(0, pairs_per_axis)
        top_pairs = np.argpartition(
            -(scores[:, 0, i] + scores[:, 1, j]), min(n_probes, len(i)) - 1, axis=1
        )[:, :n_probes]
        first_axis = np.take_along_axis(axes[:, 0], i[top_pairs], 1)
        second_axis = np.take_along_axis(axes[:, 1], j[top_pairs], 1)
        return self._bucket(first_axis, second_axis, n_axes).ravel()

    def probed_buckets(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return one row of :meth:`probes` per query in a batch."""
        return np.array(
            [
                self.probes(alignments, n_probes)
                for alignments in self.alignments(vectors)
            ]
        )

    def probes_needed(self, query: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return, for each neighbour, a per-table probe count sufficient for the query to find it."""
        alignments = self.alignments(np.vstack([query, neighbours]))
        probe_counts = []
        for (first_scores, second_scores), nearest_axes in zip(
            alignments[0], alignments[1:].argmax(axis=3).swapaxes(0, 1), strict=True
        ):
            bucket_scores = (
                first_scores[nearest_axes[:, 0]] + second_scores[nearest_axes[:, 1]]
            )
            n_lower = np.searchsorted(
                np.sort(second_scores), bucket_scores[:, None] - first_scores - 1e-6
            )
            probe_counts.append((len(second_scores) - n_lower).sum(axis=1))
        return np.min(probe_counts, axis=0)


class _Reranker:
    """Ranks a tile's vectors by exact cosine similarity. Identical vectors score the same regardless of position."""

    def __init__(self, tile: Tile, k: int):
        self._tile, self._k = tile, k
        self._vectors, self._lengths = _rescale_vectors(tile.vectors)
        self._queries, self._query_lengths = _rescale_vectors(tile.query_vectors)

    def best(self, query_idx: int, rows: np.ndarray | slice) -> Hits:
        dot_products = np.einsum(
            "nd,d->n", self._vectors[rows], self._queries[query_idx]
        )
        scores = dot_products / (self._lengths[rows] * self._query_lengths[query_idx])
        candidates = np.flatnonzero(
            self._tile.ids[rows] != self._tile.query_ids[query_idx]
        )
        if len(candidates) > self._k:
            candidates = candidates[
                scores[candidates]
                >= np.partition(scores[candidates], -self._k)[-self._k]
            ]
        tile_rows = candidates if isinstance(rows, slice) else rows[candidates]
        return Hits.best(
            [Hits(np.full(len(candidates), query_idx), tile_rows, scores[candidates])],
            self._k,
        )

    def scan(self) -> list[Hits]:
        return [
            self.best(query_idx, slice(None)) for query_idx in range(len(self._queries))
        ]


def _with_buckets(
    df: DataFrame,
    hashing: CrossPolytopeHash,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add each ``vector``'s ``width`` and ``buckets``, applying ``bucket_fn`` to batches of equal dimension."""
    with_width = df.selectExpr("*", "size(vector) AS width")

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in batch["width"].unique():
                same_width = batch.filter(pc.equal(batch["width"], width))
                for bucket_ids in map(
                    bucket_fn, hashing.lots(as_matrix(same_width["vector"]))
                ):
                    offsets = (
                        np.arange(len(bucket_ids) + 1, dtype=np.int32)
                        * bucket_ids.shape[1]
                    )
                    chunk = same_width.take(np.arange(len(bucket_ids)))
                    same_width = same_width[len(bucket_ids) :]
                    yield chunk.append_column(
                        "buckets", pa.ListArray.from_arrays(offsets, bucket_ids.ravel())
                    )

    return map_batches(
        with_width,
        hash_batches,
        f"{with_width.schema.toNullable().toDDL()}, buckets array<long>",
    )


def _probe_cell(k: int, members: pa.Table, visitors: pa.Table) -> pa.Table:
    """Return, for each query in ``visitors``, the ``k`` nearest items in ``members`` that share a bucket with it."""
    if not (len(members) and len(visitors)):
        return pa.table({})
    entries = members.sort_by([("vec_id", "ascending"), ("lot", "ascending")])
    item_keys, buckets = entries["lot"].to_numpy(), entries["bucket"].to_numpy()
    is_first = np.append(True, item_keys[1:] != item_keys[:-1])
    tile = Tile.of(entries.filter(is_first), visitors)
    tile_rows = (is_first.cumsum() - 1)[np.argsort(buckets)]
    buckets, reranker, query_hits = np.sort(buckets), _Reranker(tile, k), []
    for query_idx, probed in enumerate(visitors["buckets"]):
        starts, ends = (
            buckets.searchsorted(probed.values.to_numpy(), side)
            for side in ("left", "right")
        )
        candidates, _ = count_values(tile_rows[concat_ranges(starts, ends - starts)])
        query_hits.append(reranker.best(query_idx, candidates))
    hits = Hits.best(query_hits, k)
    return pa.table(tile.result(hits, lot=item_keys[is_first][hits.rows]))


def _scan_tile(k: int, tile: Tile) -> dict:
    return tile.result(Hits.best(_Reranker(tile, k).scan(), k))


def _measure_tile_probes(hashing: CrossPolytopeHash, k: int, tile: Tile) -> dict:
    """Return the exact nearest neighbours and the number of probes needed to find each one."""
    query_hits = _Reranker(tile, k).scan()
    pairs = zip(tile.query_vectors, query_hits, strict=True)
    probe_counts = [
        hashing.probes_needed(query, tile.vectors[hits.rows]) for query, hits in pairs
    ]
    return tile.result(Hits.best(query_hits, k), depth=np.concatenate(probe_counts))


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df, "double").filter("exists(vector, x -> x != 0)")


class CosineIndex:
    """LSH index over ``items`` (``vec_id``, ``embedding``). Hash tables are built lazily on the first search.

    Each task holds about ``shard_rows`` items and ``block_rows`` queries. Neither setting affects the result.

    Items and queries are dropped if their id is null, or their vector is null, empty, all zeros or contains a null
    or non-finite value. Other columns are ignored, and an empty table on either side yields no rows.
    """

    def __init__(
        self,
        items: DataFrame,
        hashing: CrossPolytopeHash = CrossPolytopeHash(),
        shard_rows: int = 32_768,
        block_rows: int = 16_384,
    ):
        self.hashing = hashing
        self._collection = VectorShards(
            _filter_nonzero_vectors(items), shard_rows, block_rows
        )

    def _search(
        self,
        queries: DataFrame,
        n_queries: int,
        tile_fn: partial,
        k: int,
        extra_schema: str = "",
    ) -> DataFrame:
        candidates = self._collection.search(
            queries,
            n_queries,
            self._collection.shards,
            tile_fn,
            f"score double{extra_schema}",
        )
        return ranked(candidates, k)

    def probes_for(self, recall: float, k: int, sample_rows: int = 200) -> int:
        """Estimate the probes per table needed to reach ``recall`` at ``k``, sampling up to ``sample_rows`` vectors."""
        sample = bounded_sample(self._collection.vectors, "vector", sample_rows)
        measure_probes = partial(_measure_tile_probes, self.hashing, k)
        probe_counts = self._search(
            materialize(as_queries(sample)),
            sample_rows,
            measure_probes,
            k,
            ", depth long",
        ).toArrow()["depth"]
        return (
            int(np.quantile(probe_counts.to_numpy(), recall, method="higher"))
            if len(probe_counts)
            else 1
        )

    @cached_property
    def cells(self) -> BucketCells:
        hashed = _with_buckets(
            self._collection.vectors, self.hashing, self.hashing.buckets
        )
        return BucketCells(hashed, self._collection.shard_rows)

    def _probed(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return the nearest items in each query's probed buckets, deduplicated across hash tables."""
        hashed_queries = _with_buckets(
            queries,
            self.hashing,
            partial(self.hashing.probed_buckets, n_probes=n_probes),
        )
        candidates = self.cells.search(
            hashed_queries,
            self._collection.block_rows,
            partial(_probe_cell, k),
            _CANDIDATE_SCHEMA,
        )
        return ranked(
            aggregate(
                candidates, [*QUERY_KEY, "vec_id", "lot"], {"score": "max(score)"}
            ).drop("lot"),
            k,
        )

    def nearest(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return the approximate top ``k`` items per query: ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

        Items with the query's id or a different dimension are excluded. A query with fewer than ``k`` hits is retried
        with more probes, then falls back to a full scan, so it gets fewer rows only if no more items are eligible.
        Ties go to the smaller id. Duplicate items count separately, while duplicate queries are deduplicated.
        """
        pending, (n_pending,) = store_with_metrics(
            as_queries(_filter_nonzero_vectors(queries)), "count(*)"
        )
        results = []
        for probe_count in (n_probes, _DEPTH_FACTOR * n_probes):
            hits = materialize(self._probed(pending, k, probe_count))
            completed = hits.filter(f"rank = {k}").select(*QUERY_KEY)
            results.append(hits.join(completed, QUERY_KEY, "semi"))
            pending, (n_pending,) = store_with_metrics(
                pending.join(completed, QUERY_KEY, "anti"), "count(*)"
            )
            if not n_pending:
                break
        else:
            results.append(self._search(pending, n_pending, partial(_scan_tile, k), k))
        return reduce(DataFrame.unionByName, results).select(
            "query_id", "rank", "vec_id", "score"
        )
