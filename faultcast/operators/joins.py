"""Skew-resistant joins and row replication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.session import broadcast_rows, shuffle_partitions, task_rows
from faultcast.storage import store_with_metrics

_MAX_COPIES_PER_EXPLODE = 100


class Lookup:
    """A materialized lookup table with one row per join key and the expected number of matching rows in ``n_rows``.

    A table within the broadcast row limit is broadcast in full. Otherwise only the hot keys are broadcast: those
    matching more than ``1 / limit`` of all rows, so there are at most ``limit``. Other keys use a sort-merge join.
    """

    SIZES = ("count(*)", "sum(n_rows)", "max(n_rows)")

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup by materializing ``table`` and collecting its size metrics in the same pass."""
        materialized, sizes = store_with_metrics(table, *cls.SIZES)
        return cls(materialized, keys, sizes)

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        sizes: Sequence[int | None] | None = None,
    ):
        self.table = table
        self.keys = list(keys)
        self.n_keys, total, largest = sizes or table.selectExpr(*self.SIZES).first()
        self.total = total or 0
        self.largest = largest or 0
        limit = broadcast_rows(table.sparkSession)
        if self.n_keys <= limit:
            self._heavy = F.broadcast(table)
            self._light = None
        else:
            is_hot_key = F.col("n_rows") > total / limit
            self._heavy = F.broadcast(table.filter(is_hot_key))
            self._light = table.filter(~is_hot_key).hint("merge")

    def matched(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the lookup table."""
        broadcast_matches = df.join(self._heavy, self.keys)
        if self._light is None:
            return broadcast_matches
        return broadcast_matches.unionByName(
            df.join(self._heavy, self.keys, "anti").join(self._light, self.keys)
        )

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Anti join ``df`` to the lookup table, keeping rows with no matching key."""
        remaining = df.join(self._heavy, self.keys, "anti")
        return (
            remaining
            if self._light is None
            else remaining.join(self._light, self.keys, "anti")
        )

    def attached(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the lookup table."""
        if self._light is None:
            return df.join(self._heavy, self.keys, "left")
        remaining = df.join(self._heavy, self.keys, "anti").join(
            self._light, self.keys, "left"
        )
        return df.join(self._heavy, self.keys).unionByName(remaining)


def salted_join(
    df: DataFrame,
    lookup: Lookup,
    salt_by: str,
    how: str = "inner",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run a salted shuffle join that scans ``df`` once. Intended for lookup tables that grow with ``df``.

    Keys that exceed the per-task row limit are salted with a hash of the ``salt_by`` column, or of all columns
    if it is ``*``. ``columns`` selects the lookup columns to add and defaults to all of them.
    """
    spark, keys = df.sparkSession, lookup.keys
    table = lookup.table if columns is None else lookup.table.select(*keys, *columns)
    limit = task_rows(spark)
    if lookup.largest <= limit:
        return df.join(table.hint("merge"), keys, how)
    hot_keys = (
        lookup.table.filter(f"n_rows > {limit}")
        .orderBy(F.desc("n_rows"), *keys)
        .limit(broadcast_rows(spark))
    )
    salt_counts = F.broadcast(
        hot_keys.selectExpr(*keys, f"ceil(n_rows / {limit}) AS _salts")
    )
    left = df.join(salt_counts, keys, "left").withColumn(
        "_salt", F.expr(f"pmod(xxhash64({salt_by}), nvl(_salts, 1))")
    )
    exploded_salts = F.expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    right = table.join(salt_counts, keys, "left").withColumn("_salt", exploded_salts)
    return (
        left.drop("_salts")
        .join(right.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def replicate_rows(
    df: DataFrame, keys: Sequence[str], count_col: str, max_copies: int
) -> DataFrame:
    """Replicate each row ``count_col`` times. Counts must be between 1 and ``max_copies``.

    If ``max_copies`` is large, the copies are first split into chunks. A row's chunks are assigned to partitions
    round-robin, starting from a hash of its ``keys``, so the assignment is deterministic across task retries.
    """
    if max_copies > _MAX_COPIES_PER_EXPLODE:
        n_partitions = shuffle_partitions(df.sparkSession)
        chunks = df.selectExpr(
            "*",
            f"explode(sequence(0L, {count_col} - 1, {_MAX_COPIES_PER_EXPLODE}L)) AS _done",
        )
        partition_id = F.expr(
            f"int(pmod(hash({', '.join(keys)}) + _done div {_MAX_COPIES_PER_EXPLODE}, {n_partitions}))"
        )
        partitioned = chunks.repartitionById(n_partitions, partition_id)
        df = partitioned.withColumn(
            count_col, F.expr(f"least({count_col} - _done, {_MAX_COPIES_PER_EXPLODE})")
        ).drop("_done")
    return df.selectExpr(
        "*", f"explode(array_repeat(0, int({count_col}))) AS _copy"
    ).drop(count_col, "_copy")
