"""Tests for retrieval-based packing: lossless round trips of token IDs, and BM25 scores against the formula."""

import math
from collections import Counter
from functools import partial
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faultcast.llm import bm25, indexed_corpus
from faultcast.llm.bm25 import (
    K1,
    B,
    CorpusStatistics,
    InvertedIndex,
    QueryBlock,
    ShardIndex,
)
from faultcast.llm.indexed_corpus import WEIGHT_STEPS, IndexedCorpus, search
from faultcast.llm.packing import pack_by_retrieval, assemble_sequences
from faultcast.llm.queries import TOKENIZER
from faultcast.llm.tokens import ByteLevelBpe, resolve_vocabulary_path
from faultcast.session import run_in_parallel, create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import add_conflicting_columns, documents, prose


@pytest.fixture(scope="module")
def tokenizer() -> ByteLevelBpe:
    return ByteLevelBpe.from_file(resolve_vocabulary_path(TOKENIZER))


def decode_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


def compute_reference_bm25_scores(
    texts: list[str], steps: int | None = None
) -> np.ndarray:
    """Return the BM25 score matrix, one row per query text. If given, quantize weights to multiples of ``1 / steps``."""
    term_counts = [Counter(text.split()) for text in texts]
    tf = np.array(
        [[counts[term] for counts in term_counts] for term in set().union(*term_counts)]
    ).T
    doc_freqs = (tf > 0).sum(axis=0)
    doc_lengths = tf.sum(axis=1, keepdims=True)
    idf = np.maximum(np.log((len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5)), 0)
    weights = (
        idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * doc_lengths / doc_lengths.mean()))
    )
    return (tf > 0) @ (
        np.rint(weights.astype(np.float32) * steps) / steps if steps else weights
    ).T


def test_shard_scores_use_global_corpus_statistics(spark):
    texts = [prose(n, 5 + 3 * n) for n in range(40)]
    term_counts = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    mean_length = sum(counts.total() for counts in term_counts) / 41

    def compute_expected_score(query: Counter, tf: Counter) -> float:
        length_norm = K1 * (1 - B + B * tf.total() / mean_length)
        idf_by_term = {
            term: max(
                math.log((41 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)), 0
            )
            for term in query
        }
        return sum(
            idf * tf[term] * (K1 + 1) / (tf[term] + length_norm)
            for term, idf in idf_by_term.items()
        )

    statistics = CorpusStatistics.of(documents(spark, [*texts, None]).repartition(3))
    index = ShardIndex(
        pa.array([text.upper() + "!" for text in texts[30:]]), statistics
    )
    assert index.scores(0)[1:] == pytest.approx(
        [
            compute_expected_score(term_counts[30], counts)
            for counts in term_counts[31:]
        ],
        rel=1e-5,
    )


def test_rare_terms_keep_their_weight_among_many_common_terms(spark):
    terms = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    texts = [
        " ".join(terms[:2_000]),
        " ".join(terms[1_000:3_000]),
        *[" ".join(terms[3_000:])] * 5,
    ]
    index = ShardIndex(
        pa.array(texts), CorpusStatistics.of(documents(spark, texts).repartition(3))
    )
    assert index.scores(0) == pytest.approx(
        compute_reference_bm25_scores(texts)[0], rel=1e-5
    )


def test_packs_every_token_exactly_once_without_gaps(spark, tokenizer):
    texts = [prose(n, n * 7 % 90, "fi") for n in range(200)] + [
        None,
        "",
        "a <|endoftext|> b",
        prose(1, 60_000),
    ]
    texts += [" a" * 63, " a" * 64, " a" * 127]
    documents_df = add_conflicting_columns(
        documents(spark, texts), "route", "start", "ids", "offset"
    )
    packed_df = pack_by_retrieval(
        documents_df, tokenizer, capacity=64, end_id=0, shard_bytes=12_000
    )
    chunks = packed_df.toPandas()
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    assert chunks.doc_id.nunique() == len(texts)
    for doc_id, doc_chunks in chunks.sort_values("start").groupby("doc_id"):
        expected = [
            *reference_tokenizer.encode(
                texts[doc_id] or "", add_special_tokens=False
            ).ids,
            0,
        ]
        assert decode_token_ids(b"".join(doc_chunks.ids)) == expected and set(
            doc_chunks.doc_tokens
        ) == {len(expected)}
        assert (
            doc_chunks.start == doc_chunks.length.cumsum() - doc_chunks.length
        ).all() and (doc_chunks.ids.map(len) == 4 * doc_chunks.length).all()
    sorted_chunks = chunks.sort_values("offset")
    assert (
        sorted_chunks.offset
        == sorted_chunks.groupby("sequence_id").length.cumsum() - sorted_chunks.length
    ).all()
    sequences = assemble_sequences(packed_df, 64, pad_id=70_000).toPandas()
    assert sequences.n_tokens.max() == 64 and sequences.n_tokens.mean() > 0.99 * 64
    ids_by_sequence = sorted_chunks.groupby("sequence_id").ids.agg(b"".join)
    for row in sequences.itertuples():
        padding = (
            [] if row.n_tokens.bit_count() == 1 else [70_000] * (64 - row.n_tokens)
        )
        assert (
            decode_token_ids(row.ids)
            == decode_token_ids(ids_by_sequence[row.sequence_id]) + padding
        )


def test_fills_window_with_seed_neighbours_excluding_duplicates(spark, tokenizer):
    topics = [" cat dog", " red blue", " sun moon", " salt pepper", " gold iron"]
    texts = [f"{topic} {n}" for n in range(3) for topic in topics] * 2
    chunks = pack_by_retrieval(
        documents(spark, texts), tokenizer, capacity=12, end_id=0
    ).toPandas()
    windows = sorted(
        sorted(window.doc_id % 15) for _, window in chunks.groupby("sequence_id")
    )
    assert windows == sorted([[topic, topic + 5, topic + 10] for topic in range(5)] * 2)
    assert (
        chunks.relevance.isna() == (chunks.offset == 0)
    ).all() and chunks.relevance.min() > 0


def build_index(weights: np.ndarray) -> InvertedIndex:
    """Build an inverted index from a document-term weight matrix."""
    term_ids, doc_ids = np.nonzero(weights.T)
    terms_and_counts = np.unique(term_ids, return_counts=True)
    return InvertedIndex(
        *terms_and_counts,
        doc_ids.astype(np.int16),
        weights[doc_ids, term_ids],
        len(weights),
    )


@pytest.mark.parametrize("n_common", [0, 20, 1000])
@pytest.mark.parametrize("depth", [1, 5, 400])
def test_pruning_keeps_only_documents_meeting_a_score_threshold(
    monkeypatch, n_common, depth
):
    monkeypatch.setattr(bm25, "_N_COMMON", n_common)
    monkeypatch.setattr(bm25, "_STEP_PAIRS", 50)
    rng = np.random.default_rng(depth)
    has_term = rng.random((500, 300)) < rng.random((500, 1)) * 8 / np.arange(1, 301)
    queries = has_term[:100]
    weights = has_term[100:] * rng.integers(1, 9, (400, 300))
    candidate_ids = rng.permutation(400)[:350]
    expected = weights[candidate_ids] @ queries.T
    thresholds = np.maximum(np.sort(expected, axis=0)[-min(depth, 350)], 20).astype(
        np.float32
    )
    matches, scores = QueryBlock(build_index(queries)).reaching(
        build_index(weights), candidate_ids, thresholds
    )
    assert (
        0 < len(matches) < 350
        and matches.tolist()
        == np.flatnonzero((expected >= thresholds).any(axis=1)).tolist()
    )
    assert scores.tolist() == expected[matches].tolist()


def test_search_returns_exact_top_k_across_shards(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(bm25, "_N_COMMON", 8)
    monkeypatch.setattr(indexed_corpus, "_BLOCK_LOAD", 10_000)
    texts = [prose(n % 110, 6 + n % 22, ["en", "fi"][n % 2]) for n in range(150)]
    corpus = IndexedCorpus(
        documents(spark, texts).repartition(3), tokenizer, end_id=0, shard_bytes=2_000
    )
    documents_df = corpus.documents.withColumnRenamed("doc_id", "key")
    scores = compute_reference_bm25_scores(texts, WEIGHT_STEPS)
    hits = search(
        documents_df.where("key % 3 = 0"),
        documents_df.where("key % 3 > 0"),
        depth=4,
        n_seeds=50,
    ).toPandas()
    assert hits.relevance.tolist() == scores[hits.seed, hits.key].tolist()
    for seed in range(0, len(texts), 3):
        candidate_scores = [
            scores[seed, key]
            for key, text in enumerate(texts)
            if key % 3 and text != texts[seed]
        ]
        top_scores = sorted(filter(None, candidate_scores), reverse=True)[:4]
        assert (
            hits[hits.seed == seed].sort_values("place").relevance.tolist()
            == top_scores
        )


def test_packs_close_neighbours_in_relevance_order_regardless_of_partitioning(
    spark, tokenizer
):
    texts = [prose(n, 6 + n % 20) for n in range(96)]

    def run_packing(n_partitions: int, shard_bytes: int) -> pa.Table:
        documents_df = documents(spark, texts).repartition(n_partitions)
        return pack_by_retrieval(
            documents_df, tokenizer, capacity=128, end_id=0, shard_bytes=shard_bytes
        ).toArrow()

    chunks, repartitioned_chunks = run_in_parallel(
        spark, [partial(run_packing, 2, 2_000), partial(run_packing, 7, 1 << 20)]
    )
    assert_same_rows(chunks, repartitioned_chunks)
    sorted_chunks = chunks.to_pandas().sort_values("offset")
    scores = compute_reference_bm25_scores(texts, WEIGHT_STEPS)
    windows = sorted_chunks.groupby("sequence_id")
    seeds = windows.doc_id.transform("first")
    is_neighbour = sorted_chunks.offset > 0
    assert (
        sorted_chunks.relevance[is_neighbour].tolist()
        == scores[seeds[is_neighbour], sorted_chunks.doc_id[is_neighbour]].tolist()
    )
    assert (
        not (windows.relevance.diff() > 0).any()
        and (windows.length.sum() < 128).sum() <= 1
    )
    # Documents that outscore a seed's first neighbour were needed in other windows; there should be few of them.
    first_neighbours = sorted_chunks[windows.cumcount() == 1]
    assert (
        np.median(
            (
                scores[seeds[first_neighbours.index]]
                > first_neighbours.relevance.to_numpy()[:, None]
            ).sum(axis=1)
        )
        <= 5
    )


def test_sequences_with_power_of_two_length_are_not_padded(spark):
    rows = [(n, 0, n, bytes(4 * n)) for n in (3, 4, 12)]
    chunks_df = create_local_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert sorted(
        len(row.ids) // 4
        for row in assemble_sequences(chunks_df, 12, pad_id=9).collect()
    ) == [4, 12, 12]


def test_fills_windows_when_shards_contain_only_duplicates_and_empty_texts(
    spark, tokenizer
):
    documents_df = documents(spark, [" cat dog"] * 14 + [""] * 18)
    chunks = pack_by_retrieval(
        documents_df, tokenizer, capacity=20, end_id=0, shard_bytes=500
    ).toPandas()
    assert chunks.groupby("doc_id").length.sum().tolist() == [3] * 14 + [1] * 18
    assert chunks.groupby("sequence_id").length.sum().tolist() == [20] * 3


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tokenizer):
    documents_df = create_local_df(
        spark, [(None, " a"), (1, None), (1, None)], "doc_id long, text string"
    )
    chunks = pack_by_retrieval(documents_df, tokenizer, capacity=8, end_id=5).collect()
    assert Counter((row.doc_id, *decode_token_ids(row.ids)) for row in chunks) == {
        (None, 257, 5): 1,
        (1, 5): 2,
    }
    assert (
        pack_by_retrieval(
            documents(spark, []), tokenizer, capacity=8, end_id=5
        ).collect()
        == []
    )
