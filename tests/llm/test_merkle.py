"""Tests that the Merkle manifest matches reference trees built level by level and that its proofs detect changes."""

import pytest
from pyspark.sql import functions as F

from faultcast.llm.merkle import MerkleManifest, row_hash, verified
from faultcast.session import create_local_df
from tests.llm.merkle_trees import hash_leaf, build_manifest
from tests.llm.samples import add_conflicting_columns, prose

FIELDS = ("doc_id", "source", "text")


def table(spark, rows):
    documents_df = create_local_df(
        spark, rows, "doc_id long, source string, text string"
    )
    return add_conflicting_columns(
        documents_df, "tree", "rank", "hash", "key", "leaf", "proof"
    )


def assert_matches_reference_tree(
    spark, rows: list[tuple], manifest: MerkleManifest
) -> None:
    entries = verified(manifest.entries(table(spark, rows).repartition(3))).collect()
    expected = build_manifest(
        [(row[0], row[1], hash_leaf(*row)) for row in rows], manifest.arity
    )
    actual = [(*entry[:5], list(map(tuple, entry.proof))) for entry in entries]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(entry.verified for entry in entries)


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 2), (3, 5), (2, 3)])
def test_entries_match_reference_tree_regardless_of_block_size(
    tight, arity, block_levels
):
    source_sizes = {
        None: 4,
        "": 1,
        "B": 2,
        "a": 3,
        "b": 9,
        "c": 10,
        "é": 27,
        "\uffff": 28,
        "\U0001f600": 1,
        "hot": 163,
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 251 - 9, source, prose(n, n % 4)) for n, source in enumerate(sources)
    ]
    rows += [
        (None, "odd", "x"),
        (5, "odd", None),
        (5, "odd", "-"),
        (6, "odd", "ü\n" * 500_000),
        *[(7, "odd", "")] * 3,
    ]
    assert_matches_reference_tree(
        tight, rows, MerkleManifest(FIELDS, arity=arity, block_levels=block_levels)
    )


def test_single_leaf_is_its_own_root(spark):
    leaf_hash = hash_leaf(1, "a", None)
    assert MerkleManifest(FIELDS).entries(table(spark, [(1, "a", None)])).collect() == [
        (1, "a", leaf_hash, leaf_hash, leaf_hash, [])
    ]


def test_empty_input_returns_no_entries(spark):
    assert MerkleManifest(FIELDS).entries(table(spark, [])).collect() == []


def test_proofs_flag_only_modified_rows_without_a_join(spark):
    documents_df = table(spark, [(n, "ab"[n % 2], prose(n, 3)) for n in range(20)])
    # Simulate two texts being modified after the manifest was built.
    documents_df = documents_df.withColumn(
        "copy",
        F.expr("CASE doc_id WHEN 3 THEN text || ' ' WHEN 8 THEN NULL ELSE text END"),
    )
    entries_df = MerkleManifest(FIELDS).entries(
        documents_df, {"copied": row_hash(["doc_id", "source", "copy"])}
    )
    assert "Join" not in entries_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(
        row.doc_id
        for row in verified(entries_df, "copied").collect()
        if not row.verified
    ) == [3, 8]
    assert not any(
        row.verified
        for row in verified(
            entries_df.withColumn("leaf", F.lit(None).cast("string"))
        ).collect()
    )


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="two children"):
        MerkleManifest(FIELDS, arity=1)
