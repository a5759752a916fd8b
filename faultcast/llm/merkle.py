"""Build a dataset manifest as a Merkle tree, with one root hash and an inclusion proof for each row.

A node's rank, written in base ``arity``, encodes its path. The tree is built bottom-up by aggregating over one
digit of the rank at a time, with each group nesting its children in a struct. A *block* covers several digits
in a single shuffle; the block roots then become the input nodes of the next *tier* of blocks.

Proofs are generated by unnesting those structs: each child is annotated with its sibling hashes and exploded.
This avoids any leaf-level join. Only one path per block is passed between tiers.

Hashes are lower-case hex SHA-256 digests. A parent is the hash of its children's concatenated hex digests.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate, quoted
from faultcast.operators.ordering import with_row_number, with_running_aggregates
from faultcast.session import shuffle_partitions
from faultcast.storage import store_with_metrics, spool

_PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"
_POSITION_KEY = ["tree", "rank"]


def row_hash(fields: Sequence[str]) -> Column:
    """Hash the given columns, encoding each as ``-`` if null and ``<number of bytes>:<value as text>`` otherwise."""
    string_exprs = [f"string({quoted(name)})" for name in fields]
    encoded_cols = [
        F.expr(f"coalesce(octet_length({expr}) || ':' || {expr}, '-')")
        for expr in string_exprs
    ]
    return F.sha2(F.concat(*encoded_cols), 256)


def verified(entries_df: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Verify each entry by recomputing the root from the hash in ``leaf_col`` and the entry's ``proof``.

    Adds ``folded_root``, the recomputed root, and ``verified``, whether it equals ``root``. A null leaf, proof or
    root fails verification. All rows are preserved, and existing columns with either new name are overwritten.
    """
    parent_hash = "sha2(concat(array_join(step.before, ''), node, array_join(step.after, '')), 256)"
    df = entries_df.withColumn(
        "folded_root",
        F.expr(f"aggregate(proof, {quoted(leaf_col)}, (node, step) -> {parent_hash})"),
    )
    return df.withColumn("verified", F.expr("coalesce(folded_root = root, false)"))


def _join_blocks_with_paths(blocks_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Combine each block and its path to the root into one row, using a union and an aggregation."""
    df = blocks_df.unionByName(paths_df, allowMissingColumns=True)
    df = df.repartition(shuffle_partitions(blocks_df.sparkSession), *_POSITION_KEY)
    return aggregate(
        df,
        _POSITION_KEY,
        {
            name: f"any_value({name}, true)"
            for name in df.columns
            if name not in _POSITION_KEY
        },
    )


@dataclass(frozen=True)
class MerkleManifest:
    """Merkle tree with one leaf per row (the :func:`row_hash` of ``fields``) and one subtree per ``group`` value.

    Leaves are sorted by ``key`` and subtrees by ``group``, ascending with nulls first. Until one node remains, every
    ``arity`` consecutive nodes get a parent, as does any shorter final chunk. A block spans ``block_levels`` levels,
    which bounds per-task memory and does not affect the result.
    """

    fields: Sequence[str]
    group: str = "source"
    key: str = "doc_id"
    arity: int = 3
    block_levels: int = 5

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                f"a node needs room for two children, and a block for one level: {self}"
            )

    @property
    def _block_size(self) -> int:
        return self.arity**self.block_levels

    def entries(
        self, df: DataFrame, extra_cols: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return each row's key, group, ``leaf`` hash, group ``subroot``, ``root`` and inclusion ``proof``.

        A proof has one step per level, from the leaf up, with the sibling hashes ``before`` and ``after`` the node.
        ``extra_cols`` defines additional small columns to pass through to the output.

        Fields may be null or empty, which hash differently, and text is hashed in full. Null group values form
        their own group. Ties on the key are ordered by leaf hash, and each duplicate row gets its own leaf. Other
        columns are ignored. Empty input produces no entries and therefore no root.
        """
        payload_cols = [F.col(quoted(self.key)), F.col(quoted(self.group))]
        payload_cols += [col.alias(name) for name, col in (extra_cols or {}).items()]
        leaf_hash = row_hash(self.fields).alias("hash")
        leaves_df = df.select(
            payload_cols[0].alias("key"),
            payload_cols[1].alias("tree"),
            leaf_hash,
            F.struct(*payload_cols).alias("load"),
        )
        leaves_df, (n_rows,) = store_with_metrics(leaves_df, "count(*)", store=spool)
        order_cols = ["key", "hash", "tie"]
        aggs = {"rank": F.lit(1)}
        leaves_df = leaves_df.withColumn("tie", F.xxhash64("load"))
        ranked_df = with_running_aggregates(
            leaves_df,
            ["tree"],
            order_cols,
            aggs,
            n_rows=n_rows,
            slab_rows=self._block_size,
        )
        tiers = self._tiers(
            ranked_df.selectExpr(
                "tree", "rank - 1 AS rank", "struct(hash, load) AS node"
            )
        )

        subroots_df = with_row_number(
            tiers[-1].selectExpr("tree AS load", "node.hash"), ["load"], "rank", start=0
        )
        top_tiers = self._tiers(
            subroots_df.selectExpr("0 AS tree", "rank", "struct(hash, load) AS node")
        )
        root_df = top_tiers[-1].selectExpr(
            *_POSITION_KEY,
            "node.hash AS root",
            f"cast(array() AS {_PROOF_TYPE}) AS proof",
        )
        paths_df = self._descended(top_tiers, root_df).selectExpr(
            "node.load AS tree", "0L AS rank", "node.hash AS subroot", "root", "proof"
        )
        return self._descended(tiers, paths_df).selectExpr(
            "node.load.*", "node.hash AS leaf", "subroot", "root", "proof"
        )

    def _tiers(self, nodes_df: DataFrame) -> list[DataFrame]:
        """Build and materialise each tier of blocks above the ranked nodes, until every tree is a single block."""
        blocks_df, (max_rank,) = store_with_metrics(
            self._rolled_up(nodes_df), "max(rank)"
        )
        if not max_rank:
            return [blocks_df]
        return [
            blocks_df,
            *self._tiers(
                blocks_df.selectExpr(*_POSITION_KEY, "struct(node.hash) AS node")
            ),
        ]

    def _rolled_up(self, nodes_df: DataFrame) -> DataFrame:
        """Aggregate nodes into one row per block, with its ``rank`` within the tree and a nested ``node`` struct."""
        digit_cols = [f"digit_{level}" for level in range(self.block_levels)]
        digit_exprs = [
            f"int(rank div {self.arity**level} % {self.arity}) AS {name}"
            for level, name in enumerate(digit_cols)
        ]
        df = nodes_df.selectExpr(
            "tree", f"rank div {self._block_size} AS rank", *digit_exprs, "node"
        )
        df = df.repartition(shuffle_partitions(nodes_df.sparkSession), *_POSITION_KEY)
        while digit_cols:
            lowest_digit, *digit_cols = digit_cols
            children_expr = (
                f"sort_array(collect_list(struct({lowest_digit}, node))).node"
            )
            # Ranks are contiguous, so if the first group has a single node, that node is the tree's root.
            is_root = f"size(children) = 1 AND {' + '.join(['rank', *digit_cols])} = 0"
            parent_hash = f"if({is_root}, children[0].hash, sha2(array_join(children.hash, ''), 256))"
            grouped_df = aggregate(
                df, [*_POSITION_KEY, *digit_cols], {"children": children_expr}
            )
            df = grouped_df.selectExpr(
                *_POSITION_KEY,
                *digit_cols,
                f"struct({parent_hash} AS hash, children) AS node",
            )
        return df

    def _unnested(self, blocks_df: DataFrame) -> DataFrame:
        """Explode blocks into their input nodes, extending the block's ``proof`` down to each node."""
        child_hashes = "node.children.hash"
        step_expr = f"struct(slice({child_hashes}, 1, i) AS before, slice({child_hashes}, i + 2, {self.arity}) AS after)"
        proof_expr = (
            f"if(child.hash = node.hash, proof, concat(array({step_expr}), proof))"
        )
        child_expr = f"struct(rank * {self.arity} + i AS rank, child AS node, {proof_expr} AS proof)"
        explode_expr = f"inline(transform(node.children, (child, i) -> {child_expr}))"
        for _ in range(self.block_levels):
            blocks_df = blocks_df.selectExpr(
                "* EXCEPT (rank, node, proof)", explode_expr
            )
        return blocks_df

    def _descended(self, tiers: list[DataFrame], paths_df: DataFrame) -> DataFrame:
        """Propagate proof paths from the top tier's blocks down to the bottom tier's input nodes."""
        for blocks_df in reversed(tiers):
            paths_df = self._unnested(
                _join_blocks_with_paths(blocks_df, paths_df.drop("node"))
            )
        return paths_df
