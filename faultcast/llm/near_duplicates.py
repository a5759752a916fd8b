"""Near-duplicate clustering with MinHash LSH banding, sequential Bayesian pruning and exact verification.

1. Documents with identical shingle sets are deduplicated to their smallest id.
2. The rest are bucketed by LSH band. Each shared bucket picks its best-connected document as its *anchor*,
   and all buckets with the same anchor form a *neighbourhood*. A shingle set is therefore shuffled about
   once rather than once per band, and candidate pairs are never materialized as rows.
3. Each neighbourhood is split into blocks of bounded size, with the anchor replicated to each, and linked
   per block. This connects most documents of a large near-duplicate group to the anchor.
4. The remaining *unlinked* documents are compared with every block of their neighbourhood, so no link is
   missed. If they span many blocks themselves, as pages sharing a template do, that work becomes quadratic.
   Such a neighbourhood is first split by prefix filtering on the shingles that distinguish its members.
5. Connected components merge the links from all cells (pairs of blocks) into clusters.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.llm.batches import map_batches, map_text_column
from faultcast.llm.components import connected_components
from faultcast.llm.minhash import PROFILE_SCHEMA, SKETCH_SCHEMA, MinHashScheme
from faultcast.llm.telling_shingles import PREFIX_SHINGLE_SCHEMA, telling_rows
from faultcast.llm.verification import CELL_KEY, ROOT_SCHEMA, CellLinker
from faultcast.operators.joins import Lookup, salted_join
from faultcast.session import shuffle_partitions
from faultcast.storage import materialize, store_with_metrics, spool

# Per-document overhead added to the shingle count, which caps the number of short documents in a block.
_ROW_WEIGHT = 500
# Split a neighbourhood if its unlinked documents fill more than this many blocks, recursing up to this depth.
_STRAY_BLOCKS, _DEPTH = 8, 2


def _build_neighbourhoods(
    bucket_entries: DataFrame, pull: str = "sum(n_rows) OVER (PARTITION BY doc_id)"
) -> DataFrame:
    """Aggregate (document, ``bucket``) rows into one row per ``anchor`` and document, with their shared buckets.

    A bucket's anchor is the document that maximizes ``pull``: by default, the one with the most bucket collisions.
    """
    shared_buckets = Lookup.of(
        aggregate(bucket_entries, ["bucket"], {"n_rows": "count(*)"}).filter(
            "n_rows > 1"
        ),
        ["bucket"],
    )
    candidates = materialize(
        salted_join(bucket_entries, shared_buckets, "doc_id")
        .withColumn("pull", F.expr(pull))
        .drop("n_rows")
    )
    anchors = aggregate(
        candidates,
        ["bucket"],
        {"anchor": "max(struct(pull, doc_id)).doc_id", "n_rows": "count(*)"},
    )
    anchored = salted_join(candidates, Lookup.of(anchors, ["bucket"]), "doc_id")
    member_aggs = {
        "buckets": "collect_set(bucket)",
        "weight": f"max(n_shingles) + {_ROW_WEIGHT}",
    }
    return materialize(aggregate(anchored, ["anchor", "doc_id"], member_aggs))


def _assign_blocks(members: DataFrame, capacity: int) -> tuple[DataFrame, Lookup]:
    """Hash-partition each anchor's members into ``n_blocks`` blocks with a weight of about ``capacity`` each."""
    size_aggs = {
        "n_blocks": f"least(ceil(sum(weight) / {capacity}), count(*))",
        "n_rows": "count(*)",
    }
    block_counts = Lookup.of(aggregate(members, ["anchor"], size_aggs), ["anchor"])
    assigned = block_counts.matched(members).withColumn(
        "block", F.expr("pmod(xxhash64(doc_id), n_blocks)")
    )
    return assigned.drop("n_rows"), block_counts


def _build_intra_block_cells(
    block_members: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the cells that compare each block with itself and its anchor."""
    block_expr = "explode(if(doc_id = anchor, sequence(0, n_blocks - 1), array(block)))"
    cells = block_members.selectExpr(
        "anchor", "doc_id", *extra_columns, f"{block_expr} AS seeker_block"
    )
    return cells.selectExpr(
        "*", "seeker_block AS target_block", "true AS is_seeker", "true AS is_target"
    )


def _build_cross_block_cells(
    multi_block_members: DataFrame, capacity: int
) -> DataFrame:
    """Build the cells that compare each block of unlinked documents with every block of their neighbourhood."""
    members = multi_block_members.withColumnsRenamed(
        {"block": "target_block", "n_blocks": "n_target_blocks"}
    )
    unlinked, unlinked_block_counts = _assign_blocks(
        members.filter("NOT joined"), capacity
    )
    common_columns = ("anchor", "doc_id", "buckets", "root")
    probes = unlinked.selectExpr(
        *common_columns,
        "block",
        "explode(sequence(0, n_target_blocks - 1))",
        "true",
        "false",
    )
    target_members = unlinked_block_counts.matched(members)
    targets = target_members.selectExpr(
        *common_columns,
        "explode(sequence(0, n_blocks - 1))",
        "target_block",
        "false",
        "true",
    )
    return probes.union(targets).toDF(
        *common_columns, "seeker_block", "target_block", "is_seeker", "is_target"
    )


def _filter_to_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` appears in ``members``."""
    member_ids = members.select("doc_id").distinct().withColumn("n_rows", F.lit(1))
    return Lookup.of(member_ids, ["doc_id"]).matched(rows).drop("n_rows")


def _colocate_cell_profiles(cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join profiles and partition by cell, sorting probe (``is_seeker``) rows first, starting with the anchor."""
    cell_profiles = profiles.join(cells.hint("shuffle_hash"), "doc_id")
    partitioned = cell_profiles.repartition(
        shuffle_partitions(cells.sparkSession), *CELL_KEY
    )
    return partitioned.sortWithinPartitions(
        *CELL_KEY, F.desc("is_seeker"), F.expr("doc_id != anchor"), "doc_id"
    )


def _linked(cells: DataFrame, profiles: DataFrame, scheme: MinHashScheme) -> DataFrame:
    return map_batches(
        _colocate_cell_profiles(cells, profiles),
        CellLinker(scheme, scheme.least_matches()),
        ROOT_SCHEMA,
    )


def _split_neighbourhoods(
    multi_block_members: DataFrame, profiles: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Split neighbourhoods by prefix shingle, keeping each unlinked document with every member it could match."""
    cells = _colocate_cell_profiles(
        _build_intra_block_cells(multi_block_members, "joined"), profiles
    )
    prefix_shingles = map_batches(
        cells, partial(telling_rows, scheme.percent), PREFIX_SHINGLE_SCHEMA
    )
    prefix_shingles = spool(
        prefix_shingles.selectExpr(
            "xxhash64(anchor, shingle) AS bucket", "* EXCEPT (anchor, shingle)"
        )
    )
    pruning_aggs = {
        "least": "min(n_shingles)",
        "most": "max(largest_partner)",
        "settled": "every(joined)",
    }
    buckets = aggregate(
        prefix_shingles, ["bucket"], {**pruning_aggs, "n_rows": "count(*)"}
    )
    candidate_buckets = Lookup.of(
        buckets.filter("n_rows > 1 AND least <= most AND NOT settled"), ["bucket"]
    )
    bucket_entries = salted_join(prefix_shingles, candidate_buckets, "doc_id").filter(
        "largest_partner >= least AND n_shingles <= most"
    )
    # Anchor on the smallest shingle set, since every document left in a bucket is a candidate match for it.
    return _build_neighbourhoods(
        materialize(bucket_entries.select("doc_id", "n_shingles", "bucket")),
        pull="-n_shingles",
    )


def _links(
    members: DataFrame,
    profiles: DataFrame,
    scheme: MinHashScheme,
    capacity: int,
    depth: int,
) -> DataFrame:
    """Find the links within each neighbourhood, recursively splitting oversized ones up to ``depth`` times."""
    block_members, _ = _assign_blocks(members, capacity)
    roots = materialize(
        _linked(
            _build_intra_block_cells(block_members, "buckets", "doc_id AS root"),
            profiles,
            scheme,
        )
    )
    link_status = aggregate(
        roots, ["anchor", "doc_id"], {"root": "min(root)", "joined": "any(joined)"}
    )
    multi_block_members = block_members.filter("n_blocks > 1").join(
        link_status, ["anchor", "doc_id"]
    )
    unlinked_blocks_expr = f"sum(if(joined, 0, least(weight, {capacity}))) / {capacity}"
    multi_block_members, (n_unlinked_blocks,) = store_with_metrics(
        multi_block_members, unlinked_blocks_expr
    )
    if not n_unlinked_blocks:
        return roots
    member_profiles = _filter_to_members(profiles, multi_block_members)
    if depth and n_unlinked_blocks > _STRAY_BLOCKS:
        loads = aggregate(
            multi_block_members,
            ["anchor"],
            {"load": unlinked_blocks_expr, "n_rows": "count(*)"},
        )
        oversized = Lookup.of(loads.filter(f"load > {_STRAY_BLOCKS}"), ["anchor"])
        if oversized.n_keys:
            split_members = _split_neighbourhoods(
                oversized.matched(multi_block_members), member_profiles, scheme
            )
            roots = roots.union(
                _links(
                    split_members,
                    _filter_to_members(profiles, split_members),
                    scheme,
                    capacity,
                    depth - 1,
                )
            )
            multi_block_members = oversized.unmatched(multi_block_members)
    return roots.union(
        _linked(
            _build_cross_block_cells(multi_block_members, capacity),
            member_profiles,
            scheme,
        )
    )


def _find_near_duplicate_links(
    texts: DataFrame, bucket_entries: DataFrame, scheme: MinHashScheme, capacity: int
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges with the same connected components as the full set of verified pairs."""
    members = _build_neighbourhoods(bucket_entries)
    profile = map_text_column(texts, "text", scheme.profiles, PROFILE_SCHEMA).alias(
        "profile"
    )
    profiles = spool(
        _filter_to_members(texts, members)
        .select("doc_id", profile)
        .select("doc_id", "profile.*")
    )
    return _links(members, profiles, scheme, capacity, _DEPTH).select("doc_id", "root")


def cluster_near_duplicates(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_shingles: int = 200_000,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    ``block_shingles`` sets how much data a task compares at once and does not affect the result.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which are kept
    with a null component. Rows that share an id are treated as one document, linked through any of its
    texts. The similarity threshold is inclusive. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketch = map_text_column(texts, "text", scheme.sketches, SKETCH_SCHEMA)
    sketches = spool(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    fingerprint_groups = aggregate(
        valid_sketches, ["fingerprint"], {"root": "min(doc_id)", "n_rows": "count(*)"}
    )
    exact_duplicates = Lookup.of(
        fingerprint_groups.filter("n_rows > 1"), ["fingerprint"]
    )
    deduplicated = exact_duplicates.attached(valid_sketches).filter(
        "root IS NULL OR root = doc_id"
    )
    bucket_entries = deduplicated.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    links = _find_near_duplicate_links(texts, bucket_entries, scheme, block_shingles)
    links = links.union(
        exact_duplicates.matched(valid_sketches).select("doc_id", "root")
    )
    components = connected_components(links, "doc_id", "root").withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns.

    If several rows share a kept id, the one with the longest text is kept. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(documents, scheme).filter("doc_id IS NOT NULL")
    keep_flags = aggregate(
        clusters, ["doc_id"], {"kept": "any(kept)", "n_rows": "count(*)"}
    )
    duplicate_ids = Lookup.of(keep_flags.filter("NOT kept OR n_rows > 1"), ["doc_id"])
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated = duplicate_ids.unmatched(rows)
    if duplicate_ids.largest > 1:
        longest_text_agg = {"row": "max_by(row, struct(length(row.text), row.text))"}
        deduplicated = deduplicated.unionByName(
            aggregate(
                duplicate_ids.matched(rows).filter("kept"), ["doc_id"], longest_text_agg
            )
        )
    return deduplicated.select("row.*")
