"""Hash tables partitioned across tasks, so each query is routed only to the tasks that hold its buckets.

Entries from all buckets are concatenated and split into equal-sized *cells*: small buckets share a cell, and
skewed buckets span several. A directory maps each non-empty bucket to its offset. Directory lookups carry only
keys and bucket ids. Vectors are joined afterwards, once per hash table for items and once per cell for queries.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.llm.vector_shards import QUERY_KEY
from faultcast.operators.joins import Lookup
from faultcast.operators.ordering import with_running_aggregates
from faultcast.session import shuffle_partitions
from faultcast.storage import materialize, spool

_BUCKET = ["width", "bucket"]
_CELL = ["width", "cell"]


def _explode_buckets(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.selectExpr(*key_cols, "width", "explode(buckets) AS bucket")


def _join_vectors(
    assignments: DataFrame, vectors: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return assignments.join(vectors.drop("buckets").hint("merge"), list(join_keys))


def _group_by_tile(df: DataFrame, block_expr: str) -> GroupedData:
    tiled_df = df.withColumn("block", F.expr(block_expr)).drop("n_rows", "n_blocks")
    return tiled_df.repartition(
        shuffle_partitions(df.sparkSession), *_CELL, "block"
    ).groupBy(*_CELL, "block")


class BucketCells:
    """Items (unique ``lot``, plus ``width`` and ``buckets``) partitioned into cells of about ``cell_rows`` entries."""

    def __init__(self, items: DataFrame, cell_rows: int):
        self._items = spool(items)
        self._cell_rows = cell_rows
        bucket_sizes = materialize(
            aggregate(
                _explode_buckets(self._items, []), _BUCKET, {"n_rows": "count(*)"}
            )
        )
        running_totals = with_running_aggregates(
            bucket_sizes, [], _BUCKET, {"through": F.col("n_rows")}
        )
        self._directory = Lookup.of(
            running_totals.selectExpr(*_BUCKET, "n_rows", "through - n_rows AS place"),
            _BUCKET,
        )

    def members(self) -> DataFrame:
        """Return one row per item and ``bucket`` it belongs to, with the ``cell`` assigned to that entry."""
        cell_expr = f"(place + pmod(lot, n_rows)) div {self._cell_rows} AS cell"
        assignments = self._directory.matched(
            _explode_buckets(self._items, ["lot"])
        ).selectExpr("lot", "bucket", cell_expr)
        return _join_vectors(assignments, self._items, ["lot"])

    def visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to every ``cell`` that overlaps one of its ``buckets``. Empty buckets are skipped."""
        cells = F.expr(
            f"explode(sequence(place div {self._cell_rows}, (place + n_rows - 1) div {self._cell_rows}))"
        )
        assignments = self._directory.matched(
            _explode_buckets(queries, QUERY_KEY)
        ).withColumn("cell", cells)
        query_cells = aggregate(
            assignments, [*QUERY_KEY, "cell"], {"buckets": "collect_list(bucket)"}
        )
        return _join_vectors(query_cells, queries, QUERY_KEY)

    def search(
        self,
        queries: DataFrame,
        block_rows: int,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each probed cell's items and its routed queries, about ``block_rows`` queries at a time."""
        routed_queries = spool(self.visits(spool(queries)))
        query_counts = aggregate(
            routed_queries,
            _CELL,
            {"n_rows": "count(*)", "n_blocks": f"ceil(count(*) / {block_rows})"},
        )
        probed_cells = Lookup.of(query_counts, _CELL)
        item_groups = _group_by_tile(
            probed_cells.matched(self.members()), "explode(sequence(0L, n_blocks - 1))"
        )
        query_groups = _group_by_tile(
            probed_cells.matched(routed_queries),
            "pmod(xxhash64(query_id, variant), n_blocks)",
        )
        return item_groups.cogroup(query_groups).applyInArrow(
            lambda cell_items, cell_queries: func(cell_items, cell_queries), schema
        )
