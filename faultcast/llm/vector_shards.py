"""Search a sharded vector collection with blocks of queries and merge the top-k results per query.

Vectors are assigned to shards independently of their values, so clusters and duplicates cannot cause
skew. Each task processes one shard and one query block, and returns at most k rows per query.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultcast.operators.vectors import as_matrix
from faultcast.storage import store_with_metrics, spool

#: Composite key of query id and vector hash, so different vectors with the same id remain separate queries.
QUERY_KEY = ["query_id", "variant"]

_MAX_COMPONENTS = 1 << 22


class Hits(NamedTuple):
    """Scores for (query, shard row) pairs, both identified by their task-local index."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray

    @classmethod
    def best(cls, partial_hits: list["Hits"], k: int) -> "Hits":
        """Return the top k hits per query by descending score. Ties go to the earlier row, which has the smaller id."""
        queries, rows, scores = map(np.concatenate, zip(*partial_hits, strict=True))
        order = np.lexsort((rows, -scores, queries))
        sorted_queries = queries[order]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
        ]
        return cls(queries[top_k], rows[top_k], scores[top_k])


@dataclass(frozen=True)
class Tile:
    """The input to one search task: a shard's vectors sorted by id, and a block of queries."""

    ids: np.ndarray
    vectors: np.ndarray
    query_ids: np.ndarray
    query_vectors: np.ndarray
    queries: pa.Table

    @classmethod
    def of(cls, shard: pa.Table, block: pa.Table) -> "Tile":
        vectors, query_vectors = (
            as_matrix(table["vector"].combine_chunks()) for table in (shard, block)
        )
        return cls(
            shard["vec_id"].to_numpy(),
            vectors,
            block["query_id"].to_numpy(),
            query_vectors,
            block,
        )

    def result(self, hits: Hits, **extra: np.ndarray) -> dict:
        keys = self.queries.select(QUERY_KEY).take(hits.queries)
        return (
            {name: keys[name] for name in QUERY_KEY}
            | {"vec_id": self.ids[hits.rows], "score": hits.scores}
            | extra
        )


def filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as ``vector``, dropping invalid rows.

    A row is invalid if its id is null, or its vector is null, empty or has a null or non-finite element.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )
    return vectors.where(
        "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x - x = 0)"
    )


def as_queries(vectors: DataFrame) -> DataFrame:
    """Convert vectors to queries, deduplicating by id and vector hash."""
    return vectors.selectExpr(
        "vec_id AS query_id", "xxhash64(vector) AS variant", "vector"
    ).dropDuplicates(QUERY_KEY)


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """Return the top k hits per query with their ``rank``, breaking ties by the smaller ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy(*QUERY_KEY).orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


class VectorShards:
    """Valid vectors, materialized once and searched in shards of about ``shard_rows`` by blocks of ``block_rows``.

    Both sizes are reduced for high-dimensional vectors, so that no shard or query block exceeds about 32 MiB.
    """

    def __init__(self, vectors: DataFrame, shard_rows: int, block_rows: int):
        salted = vectors.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
        self.vectors, (self.n_rows, avg_dim) = store_with_metrics(
            salted, "count(*)", "avg(size(vector))", store=spool
        )
        max_rows = _MAX_COMPONENTS / (avg_dim or 1)
        self.shard_rows, self.block_rows = (
            math.ceil(min(rows, max_rows)) for rows in (shard_rows, block_rows)
        )
        self.shards = range(max(math.ceil(self.n_rows / self.shard_rows), 1))

    def search(
        self,
        queries: DataFrame,
        n_queries: int,
        shards: range,
        search_fn: Callable[[Tile], dict],
        columns_ddl: str,
    ) -> DataFrame:
        """Run ``search_fn`` on each of ``shards`` with each query block, comparing only vectors of equal dimension."""
        schema = StructType.fromDDL(
            f"query_id long, variant long, vec_id long, {columns_ddl}"
        )
        arrow_schema = to_arrow_schema(schema)

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (shard.num_rows and block.num_rows):
                return arrow_schema.empty_table()
            return pa.table(
                search_fn(Tile.of(shard.sort_by("vec_id"), block)), arrow_schema
            )

        n_blocks = max(math.ceil(n_queries / self.block_rows), 1)
        sharded = self.vectors.selectExpr(
            "vec_id", "vector", f"pmod(lot, {len(self.shards)}) AS shard"
        )
        inputs = (
            sharded.where(f"shard BETWEEN {shards[0]} AND {shards[-1]}").selectExpr(
                "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
            ),
            queries.selectExpr(
                "*",
                f"explode(sequence({shards[0]}L, {shards[-1]})) AS shard",
                f"pmod(xxhash64(query_id, variant), {n_blocks}) AS block",
            ),
        )
        left, right = (
            df.withColumn("width", F.size("vector")).groupBy("width", "shard", "block")
            for df in inputs
        )
        return left.cogroup(right).applyInArrow(search_tile, schema)
