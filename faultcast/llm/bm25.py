"""BM25 (Robertson and Zaragoza, 2009): corpus-wide statistics and per-shard inverted indexes.

Terms are sequences of consecutive letters, with ASCII letters lowercased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.batches import (
    lengths_to_offsets,
    map_batches,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_bytes,
    count_values,
)
from faultcast.llm.shared_files import read_parquet_batches
from faultcast.llm.words import LETTERS, Words
from faultcast.storage import store_with_metrics, qualify_path, new_work_folder

K1, B = 1.2, 0.75

# A posting is packed into 64 bits: the term hash, followed by the text's index within its batch.
_TEXT_BITS = 20
# Number of postings a task buffers before emitting partial counts.
_COUNTED_POSTINGS = 1 << 22
# Sentinel keys for the total text and word counts. They sort before all terms.
_TOTALS = [-2, -1]

# A query block's terms are split into tiers: rare (in at most _RARE_SHARE of the queries), common (the
# _N_COMMON most frequent) and ordinary (the rest).
_RARE_SHARE, _N_COMMON = 1 / 50, 512
_RARE, _ORDINARY, _COMMON = range(3)
# Number of (text, query) pairs to materialize at a time.
_STEP_PAIRS = 1 << 15


@dataclass(frozen=True)
class Postings:
    """One posting per distinct (term, text) pair, sorted by term, plus the word count of each text."""

    terms: np.ndarray
    texts: np.ndarray
    frequencies: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Postings":
        if len(texts) >> _TEXT_BITS:
            raise ValueError(f"one index holds fewer than {1 << _TEXT_BITS} texts")
        words = Words.of(pc.ascii_lower(texts), LETTERS)
        lengths = np.diff(words.bounds)
        packed, frequencies = count_values(
            words.hashes() << _TEXT_BITS
            | lengths_to_segment_ids(lengths).view(np.uint64)
        )
        return cls(
            packed >> _TEXT_BITS,
            (packed & (1 << _TEXT_BITS) - 1).view(np.int64),
            frequencies,
            lengths,
        )


def _lookup_terms(
    terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``terms`` found in the sorted ``vocabulary``, and every term's insertion position."""
    positions = np.searchsorted(vocabulary, terms)
    in_bounds = np.flatnonzero(positions < len(vocabulary))
    return in_bounds[vocabulary[positions[in_bounds]] == terms[in_bounds]], positions


def _sum_term_counts(held: list[np.ndarray]) -> pa.RecordBatch:
    terms, counts = count_values(np.concatenate(held))
    return pa.record_batch({"term": terms.view(np.int64), "n": counts})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial document frequencies, followed by its text and word counts."""
    term_buffer = []
    totals = np.zeros(len(_TOTALS), np.int64)
    for batch in batches:
        texts = batch["text"].fill_null("")
        for chunk in slice_by_bytes(texts):
            postings = Postings.of(texts[chunk])
            totals += len(postings.text_lengths), postings.text_lengths.sum()
            term_buffer.append(postings.terms)
            if sum(map(len, term_buffer)) >= _COUNTED_POSTINGS:
                yield _sum_term_counts(term_buffer)
                term_buffer = []
    if term_buffer:
        yield _sum_term_counts(term_buffer)
    yield pa.record_batch({"term": _TOTALS, "n": totals})


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics. Terms missing from the ``frequencies`` table have a document frequency of 1.

    That table grows with the vocabulary, so it stays on shared storage and tasks read it in batches.
    """

    frequencies: str
    n_documents: int
    n_words: int

    @classmethod
    def of(cls, documents: DataFrame) -> "CorpusStatistics":
        spark = documents.sparkSession
        partial_counts = map_batches(
            documents.select("text"), _count, "term long, n long"
        )
        term_counts = (
            partial_counts.groupBy("term")
            .agg(F.sum("n").alias("n"))
            .filter("n > 1 OR term < 0")
        )
        path = qualify_path(spark, new_work_folder(spark, "frequencies"))
        total_exprs = [f"coalesce(max(if(term = {key}, n, 0)), 0)" for key in _TOTALS]
        _, totals = store_with_metrics(
            term_counts.sortWithinPartitions("term"),
            *total_exprs,
            store=lambda rows: rows.write.parquet(path),
        )
        return cls(path, *totals)

    def holding(self, terms: np.ndarray) -> np.ndarray:
        """Return the document frequency of each corpus term in ``terms``, which must be sorted ascending."""
        unique_terms, repeats = count_values(terms)
        doc_freqs = np.ones(len(unique_terms), np.int64)
        for batch in read_parquet_batches(self.frequencies, n_rows=1 << 18):
            matched, positions = _lookup_terms(
                batch["term"].to_numpy().view(np.uint64), unique_terms
            )
            doc_freqs[positions[matched]] = batch["n"].to_numpy()[matched]
        return np.repeat(doc_freqs, repeats)

    def weights(self, postings: Postings, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the BM25 weight of each posting. Terms in more than half of all documents get zero weight."""
        idf = np.log(
            np.maximum((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5), 1)
        )
        length_norm = K1 * (
            1
            - B
            + B * postings.text_lengths * (self.n_documents / max(self.n_words, 1))
        )
        return (
            idf
            * postings.frequencies
            * (K1 + 1)
            / (postings.frequencies + length_norm[postings.texts])
        )


@dataclass
class InvertedIndex:
    """Sorted distinct ``terms`` and their posting lists of ``texts`` and ``weights``, with list lengths in ``sizes``."""

    terms: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    weights: np.ndarray
    n_texts: int

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)

    @cached_property
    def _lists_by_text(self) -> list[np.ndarray]:
        ends = np.cumsum(np.bincount(self.texts, minlength=self.n_texts))
        return np.split(
            lengths_to_segment_ids(self.sizes)[np.argsort(self.texts, kind="stable")],
            ends[:-1],
        )

    def entries(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the posting positions in ``texts`` and ``weights`` for the given indices into ``terms``."""
        return concat_ranges(self._bounds[term_ids], self.sizes[term_ids])

    def only(self, text_ids: Sequence[int]) -> "InvertedIndex":
        """Return an index restricted to the distinct ``text_ids``, renumbered by their position in that sequence."""
        id_map = np.full(self.n_texts, -1, np.int32)
        id_map[text_ids] = np.arange(len(text_ids))
        texts = id_map.take(self.texts)
        selected = np.flatnonzero(texts >= 0)
        sizes = np.diff(np.searchsorted(selected, self._bounds))
        return InvertedIndex(
            self.terms[sizes > 0],
            sizes[sizes > 0],
            texts[selected],
            self.weights[selected],
            len(text_ids),
        )

    def scores(self, query_id: int) -> np.ndarray:
        """Score every text, using all distinct terms of the text at index ``query_id`` as the query."""
        posting_ids = self.entries(self._lists_by_text[query_id])
        return np.bincount(
            self.texts.take(posting_ids), self.weights.take(posting_ids), self.n_texts
        ).astype(float)


class QueryBlock:
    """A batch of queries, built from the texts of one index and scored together against other indexes.

    Terms are scored in tiers, rarest first, since rare terms have the highest weights and match the fewest pairs.
    Before each tier, a text is pruned if its score upper bound is below every query's threshold (MaxScore: Turtle
    and Flood, 1995). As a result, few texts reach the common tier, which requires a matrix multiplication.
    """

    def __init__(self, queries: InvertedIndex):
        self._queries = queries
        # Store the query posting lists as byte strings so each is copied in bulk rather than element by element.
        buffers = [
            pa.py_buffer(lengths_to_offsets(queries.sizes) * queries.texts.itemsize),
            pa.py_buffer(queries.texts),
        ]
        self._lists = pa.Array.from_buffers(
            pa.large_binary(), len(queries.terms), [None, *buffers]
        )
        common_ids = np.argsort(-queries.sizes, kind="stable")[:_N_COMMON]
        self._tiers = np.where(
            queries.sizes <= _RARE_SHARE * queries.n_texts, _RARE, _ORDINARY
        ).astype(np.int8)
        self._columns = np.zeros(len(queries.terms), np.int32)
        self._tiers[common_ids], self._columns[common_ids] = _COMMON, np.arange(
            len(common_ids)
        )
        self._holds_common = np.zeros((len(common_ids), queries.n_texts), np.float32)
        self._holds_common[
            lengths_to_segment_ids(queries.sizes[common_ids]),
            queries.texts[queries.entries(common_ids)],
        ] = 1

    def _add_listed(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each weight to its row for every query containing its term. Rows are sorted for cache locality."""
        sizes = self._queries.sizes[term_ids]
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _STEP_PAIRS)) + 1
        for chunk in starmap(slice, pairwise([0, *split_points, len(term_ids)])):
            flat_indices = np.repeat(rows[chunk] * scores.shape[1], sizes[chunk])
            flat_indices += np.frombuffer(
                self._lists.take(term_ids[chunk]).buffers()[2],
                self._queries.texts.dtype,
                len(flat_indices),
            )
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                np.repeat(weights[chunk], sizes[chunk]),
            )

    def _add_common(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        weight_matrix = np.zeros((len(scores), len(self._holds_common)), np.float32)
        weight_matrix[rows, self._columns[term_ids]] = weights
        scores += weight_matrix @ self._holds_common

    def reaching(
        self, index: InvertedIndex, candidates: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find which of the distinct ``candidates`` in an index meet the score threshold of at least one query.

        Returns their positions in ``candidates`` and, for each, a single-precision row with one score per query.
        """
        index = index.only(candidates)
        matched, positions = _lookup_terms(index.terms, self._queries.terms)
        posting_ids = index.entries(matched)
        term_ids = np.repeat(positions[matched], index.sizes[matched])
        text_order = np.argsort(
            index.texts.take(posting_ids).astype(np.min_scalar_type(len(candidates))),
            kind="stable",
        )
        posting_ids = posting_ids.take(text_order)
        term_ids = term_ids.take(text_order)
        texts = index.texts.take(posting_ids).astype(np.int64)
        weights = index.weights.take(posting_ids).astype(np.float32)
        tiers = self._tiers.take(term_ids)
        active = np.arange(len(candidates))
        tier_weights = np.bincount(
            3 * texts + tiers, weights, 3 * len(candidates)
        ).reshape(-1, 3)
        margins = np.broadcast_to(-thresholds, (len(candidates), len(thresholds)))
        for tier, add_scores in (
            (_RARE, self._add_listed),
            (_ORDINARY, self._add_listed),
            (_COMMON, self._add_common),
        ):
            can_qualify = (
                margins.max(axis=1) + tier_weights[active, tier:].sum(axis=1) >= 0
            )
            active = active[can_qualify]
            margins = np.ascontiguousarray(margins[can_qualify])
            text_to_row = np.full(len(candidates), -1)
            text_to_row[active] = np.arange(len(active))
            rows = text_to_row.take(texts)
            tier_postings = np.flatnonzero((tiers == tier) & (rows >= 0))
            add_scores(
                margins,
                rows[tier_postings],
                term_ids[tier_postings],
                weights[tier_postings],
            )
        meets_threshold = margins.max(axis=1) >= 0
        return active[meets_threshold], margins[meets_threshold] + thresholds


class ShardIndex(InvertedIndex):
    """Inverted index over one shard of texts, weighted by corpus-wide statistics.

    ``topics`` holds each text's term with the highest product of term frequency and document frequency. Texts
    with the same topic tend to be in the same language, and therefore to share their other common terms.
    """

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        postings = Postings.of(texts)
        doc_freqs = statistics.holding(postings.terms)
        weights = statistics.weights(postings, doc_freqs).astype(np.float32)
        has_weight = weights > 0
        super().__init__(
            *count_values(postings.terms[has_weight]),
            postings.texts[has_weight],
            weights[has_weight],
            len(texts),
        )
        topic_scores = postings.frequencies * doc_freqs
        max_scores = np.zeros(len(texts), np.int64)
        np.maximum.at(max_scores, postings.texts, topic_scores)
        self.topics = np.zeros(len(texts), np.uint64)
        np.maximum.at(
            self.topics,
            postings.texts,
            postings.terms * (topic_scores == max_scores[postings.texts]),
        )
