"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from faultcast.llm import near_duplicates
from faultcast.llm.components import connected_components
from faultcast.llm.minhash import MinHashScheme
from faultcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from faultcast.llm.telling_shingles import select_prefix_shingles
from faultcast.llm.verification import CellLinker
from faultcast.session import create_local_df
from tests.llm.samples import add_conflicting_columns, documents, prose, generate_words

TRIGRAM_SCHEME = MinHashScheme(shingle_words=3, percent=85)


def find_component_roots(nodes: range, edges: list[tuple[int, int]]) -> list[int]:
    roots = np.array(nodes)
    for edge in edges:
        min_root, max_root = sorted(roots[list(edge)])
        roots[roots == max_root] = min_root
    return roots.tolist()


def brute_force_near_duplicates(
    texts: list[str | None], scheme: MinHashScheme
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - scheme.shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + scheme.shingle_words]) for start in starts}
        )
    all_pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in all_pairs
        if 100 * len(a & b) >= scheme.percent * len(a | b) > 0
    ]
    roots = find_component_roots(range(len(texts)), similar_pairs)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    edited_words = list(words)
    for position in rng.sample(range(0, len(edited_words), 6), n_edits):
        edited_words[position] = rng.choice(["this", "that"])
    return " ".join(edited_words)


def test_splitting_skewed_group_into_blocks_preserves_clusters(tight):
    texts = [
        apply_random_edits(generate_words(0, 100), 1 + n % 6, n) for n in range(150)
    ] + [prose(0, 100)] * 40
    texts += [
        " ".join(generate_words(1, 300)[start : start + 100])
        for start in range(0, 200, 6)
    ]
    texts += [prose(2, 60) + " " + prose(n, 15) for n in range(10, 50)]
    random.Random(0).shuffle(texts)
    expected = brute_force_near_duplicates(texts, TRIGRAM_SCHEME)
    assert 50 < sum(is_representative for *_, is_representative in expected) < 150
    assert (
        sorted(
            cluster_near_duplicates(
                documents(tight, texts), TRIGRAM_SCHEME, block_shingles=8000
            ).collect()
        )
        == expected
    )


def make_templated_text(page_id: int, n_unique_words: int) -> str:
    return " ".join(
        [*generate_words(0, 200), *(f"{page_id}-{n}" for n in range(n_unique_words))]
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    texts = [make_templated_text(page_id, 22 + page_id % 20) for page_id in range(400)]
    texts += [make_templated_text(page_id, 20) for page_id in range(0, 400, 5)] + [
        make_templated_text(400, 12)
    ]
    cell_row_counts = []
    original_linked = near_duplicates._linked

    def linked_spy(cells_df, *args):
        cell_row_counts.append(cells_df.count())
        return original_linked(cells_df, *args)

    monkeypatch.setattr(near_duplicates, "_linked", linked_spy)
    expected = brute_force_near_duplicates(texts, TRIGRAM_SCHEME)
    assert 300 < sum(is_representative for *_, is_representative in expected) < 400
    assert (
        sorted(
            cluster_near_duplicates(
                documents(spark, texts), TRIGRAM_SCHEME, block_shingles=3000
            ).collect()
        )
        == expected
    )
    # With four pages per block, an all-pairs comparison would replicate each page to about 200 cells.
    assert sum(cell_row_counts) < 10 * len(texts)


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_a_prefix_shingle_within_both_size_bounds(percent):
    rng = np.random.default_rng(percent)
    anchor, *shingle_sets = [
        np.flatnonzero(rng.random(12) < density)
        for density in [0.5, *np.linspace(0.6, 0.95, 150)]
    ]
    size_bounds = [
        dict(zip(*select_prefix_shingles(shingles, anchor, percent), strict=True))
        for shingles in shingle_sets
    ]
    all_pairs = combinations(zip(map(set, shingle_sets), size_bounds, strict=True), 2)
    similar_pairs = [
        (a, b, bounds_a, bounds_b)
        for (a, bounds_a), (b, bounds_b) in all_pairs
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert similar_pairs
    for a, b, bounds_a, bounds_b in similar_pairs:
        assert any(
            bounds_a[shingle] >= len(b) and bounds_b[shingle] >= len(a)
            for shingle in bounds_a.keys() & bounds_b.keys()
        )


def test_handles_threshold_boundaries_and_edge_case_texts(spark):
    unique_words = [f"w{n}" for n in range(22)]
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
        None,
        "",
        " \n",
        "",
    ]
    texts += ["a", "A\t", "a b", "É b c", "é b c", "a\xa0b", "a a a", "a a a a a"]
    texts += [prose(1, 200_000), prose(1, 190_000), prose(1, 150_000)]
    documents_df = add_conflicting_columns(
        documents(spark, texts), "root", "anchor", "bucket", "sketch", "kept", "n_rows"
    )
    actual = sorted(cluster_near_duplicates(documents_df, TRIGRAM_SCHEME).collect())
    assert actual == brute_force_near_duplicates(texts, TRIGRAM_SCHEME)
    assert [row.component_id for row in actual[:3]] == [0, 0, 2]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text, other_text = prose(1, 200), prose(2, 50)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (3, "short"),
        (None, text),
        (None, text),
    ]
    rows += [(7, "short"), (8, other_text), (9, None), (9, None), (10, None)]
    documents_df = add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string"), "row", "kept"
    )
    expected = [
        (3, text + " more"),
        (None, text),
        (None, text),
        (8, other_text),
        (9, None),
        (10, None),
    ]
    assert sorted(
        map(tuple, drop_near_duplicates(documents_df).collect()), key=str
    ) == sorted([(*row, "clash", "clash") for row in expected], key=str)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    nodes = np.random.default_rng(0).permutation(120).tolist()
    edges = [
        *zip(nodes[:59], nodes[1:60], strict=True),
        *((nodes[60], node) for node in nodes[61:110]),
    ]
    edges_df = create_local_df(
        spark,
        [*edges, *edges[:3], (None, 1), (nodes[115], nodes[115])],
        "a long, b long",
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(range(120), edges))
        if node != root
    ]
    assert sorted(connected_components(edges_df, "a", "b").collect()) == expected


def test_min_matches_is_where_posterior_crosses_miss_probability():
    grid = np.linspace(0.85, 1, 30_001)
    for batch, min_matches in enumerate(TRIGRAM_SCHEME.least_matches().tolist(), 1):
        n = 32 * batch
        densities = [
            (n + 1.0) * math.comb(n, m) * grid**m * (1 - grid) ** (n - m)
            for m in (min_matches - 1, min_matches)
        ]
        posterior_below_min, posterior_at_min = np.trapezoid(densities, grid)
        assert posterior_below_min < TRIGRAM_SCHEME.miss_probability <= posterior_at_min
    assert (
        (1 - 0.85**6) ** TRIGRAM_SCHEME.n_bands
        <= TRIGRAM_SCHEME.miss_probability
        < (1 - 0.85**6) ** (TRIGRAM_SCHEME.n_bands - 1)
    )


@pytest.mark.parametrize(("n_shared", "n_surviving"), [(170, 300), (100, 0)])
def test_signatures_keep_pairs_at_threshold_and_prune_dissimilar_pairs(
    n_shared, n_surviving
):
    scheme = MinHashScheme(shingle_words=1, percent=85)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size))
        for pair in range(300)
        for size in (200, n_shared)
    ]
    signatures = np.frombuffer(
        b"".join(scheme.profiles(pa.array(texts)).field("signature").to_pylist()),
        np.uint16,
    )
    signatures = signatures.reshape(600, scheme.n_batches, -1).swapaxes(0, 1)
    match_rates = (signatures[:, ::2] == signatures[:, 1::2]).mean(axis=(0, 2))
    similarity = n_shared / 200
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / 256, rel=0.3
    )
    linker = CellLinker(scheme, scheme.least_matches())
    assert (
        sum(
            len(linker.survivors(signatures, n, np.array([n + 1])))
            for n in range(0, 600, 2)
        )
        == n_surviving
    )


def test_minhash_scheme_validates_parameters():
    assert MinHashScheme(percent=100).n_bands == 1
    with pytest.raises(ValueError, match="usable"):
        MinHashScheme(miss_probability=0)
