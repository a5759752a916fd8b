"""Document quality classification with attention-based multiple-instance learning.

A document is a bag of passages of up to 64 words. Each passage gets character, word and repetition features,
and :mod:`faultcast.llm.attention` learns from document labels how to weight the passages. A long text is
therefore scored as a whole, without averaging out a low-quality section.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.llm.attention import Bags, GatedAttention
from faultcast.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    map_text_column,
)
from faultcast.llm.sampling import bounded_sample
from faultcast.llm.words import Words, ngram_hashes
from faultcast.models.network import sigmoid
from faultcast.storage import store_with_metrics, spool

PASSAGE_WORDS = 64

_RUN_PASSAGES = 2048
_WORD_BUCKETS = 256
_LENGTH_BUCKETS = 16
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    " \n",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    np.float32,
)


def _count_per_passage(
    passage_ids: np.ndarray, values: np.ndarray, n_passages: int, n_values: int
) -> np.ndarray:
    """Return a histogram of ``values`` for each passage."""
    return np.bincount(
        passage_ids * n_values + values, minlength=n_passages * n_values
    ).reshape(n_passages, n_values)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ).astype(np.float32)


def _keys(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return group_ids << 32 | (hashes >> 32).astype(np.int64)


def _duplicate_ratio(keys: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each group's fraction of items that repeat an earlier one. Sorts ``keys`` (from :func:`_keys`) in place."""
    keys.sort()
    group_bounds = np.arange(n_groups + 1) << 32
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    return np.diff(duplicates.searchsorted(group_bounds)) / np.maximum(
        np.diff(keys.searchsorted(group_bounds)), 1
    )


class Passages:
    """A batch of texts, each split evenly into ``sizes`` passages. A text without words has one empty passage.

    Features are extracted in bounded batches. Only three numbers per word are held in memory for a whole text.
    """

    def __init__(self, texts: pa.Array):
        self._words = words = Words.of(texts)
        n_words = np.diff(words.bounds)
        self.sizes = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
        self._texts = text_ids = lengths_to_segment_ids(self.sizes)
        word_offsets = -(
            -concat_ranges(0, self.sizes) * n_words[text_ids] // self.sizes[text_ids]
        )
        self._word_bounds = np.append(
            words.bounds[text_ids] + word_offsets, len(words.starts)
        )
        self._byte_bounds = np.append(words.text_offsets[text_ids], len(words.data))
        non_first_passages = np.flatnonzero(word_offsets)
        self._byte_bounds[non_first_passages] = words.starts[
            self._word_bounds[non_first_passages]
        ]
        self._runs = [
            (start, min(start + _RUN_PASSAGES, len(text_ids)))
            for start in range(0, len(text_ids), _RUN_PASSAGES)
        ]

    def _hashes(self, start: int, end: int) -> np.ndarray:
        """Hash the words in the index range ``[start, end)``."""
        word_starts = self._words.starts[start:end]
        lengths = self._words.lengths[start:end]
        byte_start, byte_end = (
            (word_starts[0], word_starts[-1] + lengths[-1])
            if len(word_starts)
            else (0, 0)
        )
        return Words(
            self._words.data[byte_start:byte_end],
            np.array([0, byte_end - byte_start]),
            word_starts - byte_start,
            lengths,
        ).hashes()

    def _repeated_triples(self) -> np.ndarray:
        """Return each text's fraction of word trigrams that repeat an earlier one."""
        keys = np.empty(len(self._words.starts), np.int64)
        n_keys = 0
        bounds = self._words.bounds
        for start, end in self._word_bounds[self._runs]:
            trigrams = ngram_hashes(self._hashes(start, end + 2), 3)
            text_ids = lengths_to_segment_ids(
                np.diff(bounds.clip(start, start + len(trigrams) + 2))
            )
            valid_indices = np.flatnonzero(text_ids[:-2] == text_ids[2:])
            keys[n_keys : n_keys + len(valid_indices)] = _keys(
                text_ids[valid_indices], trigrams[valid_indices]
            )
            n_keys += len(valid_indices)
        return _duplicate_ratio(keys[:n_keys], len(self.sizes))

    def _byte_counts(self, bounds: np.ndarray) -> np.ndarray:
        """Count byte values per passage, one slice at a time because even a single word can be arbitrarily long."""
        counts = np.zeros((len(bounds) - 1, 256), np.int64)
        for slice_start in range(bounds[0], bounds[-1], SLICE_BYTES):
            slice_bounds = bounds.clip(slice_start, slice_start + SLICE_BYTES)
            counts += _count_per_passage(
                lengths_to_segment_ids(np.diff(slice_bounds)),
                self._words.data[slice_start : slice_bounds[-1]],
                *counts.shape,
            )
        return counts

    def described(self) -> Iterator[np.ndarray]:
        """Yield batches of feature vectors, one row per passage, quantized to one byte per feature.

        The features are the relative frequencies of byte values, character classes, word lengths and hashed
        words, the duplicate ratios of the passage's words and the text's trigrams, and the passage length.
        """
        trigram_duplicate_ratios = self._repeated_triples()
        for start, end in self._runs:
            bounds = self._word_bounds[start : end + 1]
            n_passages = end - start
            hashes = self._hashes(bounds[0], bounds[-1])
            lengths = self._words.lengths[bounds[0] : bounds[-1]]
            passage_ids = lengths_to_segment_ids(np.diff(bounds))
            byte_frequencies = _normalize_counts(
                self._byte_counts(self._byte_bounds[start : end + 1])
            )
            features = [
                byte_frequencies,
                byte_frequencies @ _BYTE_CLASS_MATRIX,
                _normalize_counts(
                    _count_per_passage(
                        passage_ids,
                        np.minimum(lengths, _LENGTH_BUCKETS) - 1,
                        n_passages,
                        _LENGTH_BUCKETS,
                    )
                ),
                _normalize_counts(
                    _count_per_passage(
                        passage_ids,
                        (hashes % _WORD_BUCKETS).astype(np.int64),
                        n_passages,
                        _WORD_BUCKETS,
                    )
                ),
                _duplicate_ratio(_keys(passage_ids, hashes), n_passages)[:, None],
                trigram_duplicate_ratios[self._texts[start:end], None],
                np.diff(bounds)[:, None] / PASSAGE_WORDS,
            ]
            yield np.rint(255 * np.sqrt(np.hstack(features, dtype=np.float32))).astype(
                np.uint8
            )


def build_passage_bags(texts: pa.Array) -> Bags:
    """Convert each text into a bag of passage feature vectors."""
    passages = Passages(texts)
    return Bags(np.vstack(list(passages.described())), passages.sizes)


def _serialize_passages(texts: pa.Array) -> pa.Array:
    bags = build_passage_bags(texts)
    blobs = [
        bag.tobytes() for bag in np.split(bags.instances, np.cumsum(bags.sizes)[:-1])
    ]
    return pa.StructArray.from_arrays(
        [pa.array(bags.sizes), pa.array(blobs)], ["n_passages", "passages"]
    )


def _collect_passages(
    featurized: DataFrame, sample_keys: np.ndarray, n_bytes: np.ndarray
) -> pa.Array:
    """Stream the passage features for ``sample_keys`` (ascending ``draw`` values) into one preallocated buffer.

    Collecting and then sorting would hold several copies at once, in allocators that retain their peak memory.
    """
    offsets = lengths_to_offsets(n_bytes)
    buffer = pa.allocate_buffer(offsets[-1])
    buffer_view = np.frombuffer(buffer, np.uint8)
    selected = featurized.filter(F.col("draw") <= int(sample_keys.max(initial=-1)))
    for sample_key, passages in selected.select("draw", "passages").toLocalIterator():
        start = offsets[sample_keys.searchsorted(sample_key)]
        buffer_view[start : start + len(passages)] = np.frombuffer(passages, np.uint8)
    return pa.Array.from_buffers(
        pa.large_binary(), len(sample_keys), [None, pa.py_buffer(offsets), buffer]
    )


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> pa.Table:
    """Sample labelled documents in id-hash order within both limits, extracting features on the executors."""
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        "label BETWEEN 0 AND 1"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    matched_labels, (n_matched,) = store_with_metrics(
        mean_labels.join(documents.select("doc_id").distinct(), "doc_id"), "count(*)"
    )
    sampled_labels = bounded_sample(matched_labels, "doc_id", max_documents, n_matched)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("draw").agg(
        F.max("label").alias("label"), F.max("text").alias("text")
    )
    bag = map_text_column(
        deduplicated, "text", _serialize_passages, "n_passages long, passages binary"
    )
    featurized = spool(
        deduplicated.select("draw", "label", bag.alias("bag")).select(
            "draw", "label", "bag.*"
        )
    )
    featurized = featurized.filter(F.col("n_passages") <= max_passages)
    sizes = (
        featurized.selectExpr("* EXCEPT (passages)", "length(passages) AS n_bytes")
        .toArrow()
        .sort_by("draw")
    )
    within_budget = sizes.filter(
        np.cumsum(sizes["n_passages"].to_numpy()) <= max_passages
    )
    passages = _collect_passages(
        featurized,
        within_budget["draw"].to_numpy(),
        within_budget["n_bytes"].to_numpy(),
    )
    return within_budget.drop_columns("n_bytes").append_column("passages", passages)


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier: a trained network, or a ``constant`` score if there were fewer than two distinct labels."""

    network: GatedAttention | None
    constant: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 6000,
        max_passages: int = 60_000,
        steps: int = 600,
    ) -> "QualityModel":
        """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

        The network is fitted on a sample of at most ``max_documents`` whole documents and ``max_passages``
        passages in total, at half a kilobyte each. Null ids and labels are dropped. For duplicate ids, the
        labels are averaged and the lexicographically greatest text is used. If all labels are equal, every
        text gets that label as its score. If there are no labels, the score defaults to 1.
        """
        sample = sample_training_documents(
            documents, labels, max_documents, max_passages
        )
        targets = sample["label"].to_numpy()
        sizes = sample["n_passages"].to_numpy()
        if len(set(targets)) < 2:
            return cls(None, float(targets[0]) if len(targets) else 1.0)
        instances = np.frombuffer(
            sample["passages"].chunk(0).buffers()[2], np.uint8
        ).reshape(sizes.sum(), -1)
        network = GatedAttention.fit(
            Bags(instances, sizes), targets, least_scale=32, steps=steps
        )
        # Arrow's allocator would otherwise retain the sample's memory for the lifetime of the application.
        del sample, instances
        pa.default_memory_pool().release_unused()
        return cls(network)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        passages = Passages(texts)
        if self.network is None:
            scores = np.full(len(texts), self.constant)
            attention = np.repeat(1 / passages.sizes, passages.sizes)
        else:
            logits, attention = self.network.judge(passages.described(), passages.sizes)
            scores = sigmoid(logits)
        weights = pa.ListArray.from_arrays(
            lengths_to_offsets(passages.sizes).astype(np.int32),
            attention.astype(np.float32),
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores.round(12)), weights], ["score", "attention"]
        )

    def _verdict(self, documents: DataFrame, text_column: str) -> Column:
        return map_text_column(
            documents,
            text_column,
            self._verdicts,
            "score double, attention array<float>",
        )

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, and ``attention``, the attention weight of each passage.

        Null and empty texts are both scored as a single empty passage. All rows and other columns are
        preserved; existing ``score`` and ``attention`` columns are replaced. Empty input yields empty output.
        """
        prediction = self._verdict(documents, text_column)
        return documents.withColumns(
            {"score": prediction["score"], "attention": prediction["attention"]}
        )

    def quality(self, documents: DataFrame, text_column: str = "text") -> Column:
        """Return the quality score as a column for filtering or weighting ``documents``."""
        return self._verdict(documents, text_column)["score"]

    def accepted(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Return the documents that score at least ``min_score``, with their columns unchanged."""
        return documents.filter(self.quality(documents) >= min_score)
