"""Language identification with unigram models over a fixed vocabulary, marginalized over all segmentations.

Each language has its own probability for every subword piece. A text is lowercased and split into words (runs of
letters), each prefixed with a space. No piece spans two words, so the text's likelihood is the product of the word
likelihoods, and the forward algorithm runs once per distinct word in a batch. A run of any length is one word, as
in scripts without spaces, and all its segmentations are included.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.batches import (
    BATCH_BYTES,
    map_batches,
    lengths_to_segment_ids,
    plain_text,
    slice_by_bytes,
    map_text_column,
)
from faultcast.llm.lattice import Lattice, PieceTrie, ScaledLattice
from faultcast.llm.words import LETTERS, Words
from faultcast.session import create_local_df
from faultcast.storage import spool

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Maximum word length in bytes whose probability does not underflow a double without scaling.
_MAX_UNSCALED_BYTES = 31
_LATTICE_WORDS = 16_384
_SCALED_LATTICE_WORDS = 512
_MODELS_PER_BATCH = 8
# Fraction of each language's probability mass that is spread uniformly, to cover pieces unseen in its sample.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class _DistinctWords:
    """Dictionary-encoded words: each occurrence has a text index (``texts``) and a dictionary index (``entries``)."""

    distinct: Words
    texts: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_DistinctWords":
        words = Words.of(pc.utf8_lower(texts), LETTERS)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        distinct = replace(
            words,
            starts=words.starts[representatives],
            lengths=words.lengths[representatives],
        )
        return cls(distinct, lengths_to_segment_ids(np.diff(words.bounds)), word_ids)

    def _spelled(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded byte matrix with one space-prefixed word per column, and the unpadded lengths."""
        words = self.distinct
        lengths = self.distinct.lengths[word_ids] + 1
        word_bytes = words.data.take(
            words.starts[word_ids] + np.arange(-1, lengths.max() - 1)[:, None],
            mode="clip",
        )
        word_bytes[0] = ord(" ")
        return word_bytes, lengths

    def lattices(
        self, trie: PieceTrie
    ) -> Iterator[tuple[np.ndarray, Lattice | ScaledLattice]]:
        """Batch the distinct words by similar length and yield each batch's word ids and lattice."""
        lengths = self.distinct.lengths
        short_ids = np.flatnonzero(lengths <= _MAX_UNSCALED_BYTES)
        long_ids = np.flatnonzero(lengths > _MAX_UNSCALED_BYTES)
        _, exponents = np.frexp(lengths[long_ids])
        buckets = [
            (
                short_ids[
                    np.argsort(lengths[short_ids].astype(np.uint8), kind="stable")
                ],
                Lattice,
                _LATTICE_WORDS,
            )
        ]
        buckets += [
            (long_ids[exponents == exponent], ScaledLattice, _SCALED_LATTICE_WORDS)
            for exponent in np.unique(exponents)
        ]
        for word_ids, lattice_cls, batch_size in buckets:
            for start in range(0, len(word_ids), batch_size):
                batch = word_ids[start : start + batch_size]
                yield batch, lattice_cls(trie, *self._spelled(batch))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has a row per language and a column per piece of ``trie``."""

    trie: PieceTrie
    languages: tuple[str, ...]
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        pieces: Iterable[bytes],
        texts_per_language: int = 2000,
        n_iterations: int = 3,
    ) -> "LanguageModel":
        """Fit the probabilities on ``text`` and ``lang`` by expectation-maximization, one Spark job per iteration.

        About ``texts_per_language`` distinct texts per language are sampled by hash. Rows with a null in either
        column, or labelled ``und``, are ignored. If no rows remain, the model has no languages.
        """
        trie = PieceTrie(piece for piece in pieces if _can_occur(piece))
        valid_df = labelled_df.select(
            F.col("text").cast("string"), F.col("lang").cast("string")
        )
        valid_df = valid_df.filter(
            F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED)
        )
        counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("text"))
        text_counts = counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        rates = [
            (lang, lang_id, texts_per_language / n_texts)
            for lang_id, (lang, n_texts) in enumerate(text_counts)
        ]
        rates_df = F.broadcast(
            create_local_df(
                labelled_df.sparkSession,
                rates,
                "lang string, language int, rate double",
            )
        )
        sampled_df = valid_df.join(rates_df, "lang").filter(
            "shiftrightunsigned(xxhash64(text), 1) < rate * pow(2, 63)"
        )
        train_df = spool(
            sampled_df.select("language", plain_text())
            .distinct()
            .sortWithinPartitions("language")
        )
        uniform = np.full((len(text_counts), len(trie.pieces)), 1 / len(trie.pieces))
        model = cls(trie, tuple(lang for lang, _ in text_counts), uniform)
        for _ in range(n_iterations if text_counts else 0):
            model = model._reestimated(train_df)
        return model

    def _expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_id in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], lang_id))
                counts = np.zeros(len(self.trie.pieces))
                for row_slice in slice_by_bytes(texts, BATCH_BYTES):
                    words = _DistinctWords.of(texts[row_slice])
                    frequencies = np.bincount(words.entries)
                    for word_ids, lattice in words.lattices(self.trie):
                        counts += lattice.expected_counts(
                            self.probabilities[lang_id], frequencies[word_ids]
                        )
                piece_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": lang_id * len(counts) + piece_ids,
                        "expected": counts[piece_ids],
                    }
                )

    def _reestimated(self, train_df: DataFrame) -> "LanguageModel":
        counts_df = map_batches(
            train_df, self._expected_counts, "cell long, expected double"
        )
        totals = (
            counts_df.groupBy("cell").agg(F.sum("expected").alias("expected")).toArrow()
        )
        counts = np.full(self.probabilities.shape, 1e-12)
        counts.flat[totals["cell"].to_numpy()] += totals["expected"].to_numpy()
        normalized = counts / counts.sum(axis=1, keepdims=True)
        return replace(
            self,
            probabilities=(1 - _SMOOTHING) * normalized + _SMOOTHING / counts.shape[1],
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with a row per text, a column per language and a last column for a uniform model."""
        models = [
            *self.probabilities,
            np.full(len(self.trie.pieces), 1 / len(self.trie.pieces)),
        ]
        words = _DistinctWords.of(texts)
        lattices = list(words.lattices(self.trie))
        text_log_probs = []
        for start in range(0, len(models), _MODELS_PER_BATCH):
            model_batch = np.array(models[start : start + _MODELS_PER_BATCH])
            word_log_probs = np.empty((len(model_batch), len(words.distinct.starts)))
            for word_ids, lattice in lattices:
                word_log_probs[:, word_ids] = lattice.log_likelihoods(model_batch)
            text_log_probs += [
                np.bincount(words.texts, log_probs[words.entries], len(texts))
                for log_probs in word_log_probs
            ]
        return np.stack(text_log_probs, axis=1, dtype=np.float64)

    def _log_posteriors(self, texts: pa.Array) -> np.ndarray:
        log_probs = self.log_likelihoods(texts)
        log_probs -= log_probs.max(axis=1, keepdims=True)
        return log_probs[:, :-1] - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = _has_letter(texts)
            log_posteriors = self._log_posteriors(texts)[has_letter]
            lang_ids[has_letter], scores[has_letter] = log_posteriors.argmax(
                axis=1
            ), np.exp(log_posteriors.max(axis=1))
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def identify(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its posterior probability as ``score``.

        The prior is uniform over all languages and a background model in which all pieces are equally likely,
        so a text in an unknown script scores near 0. Ties go to the first language by name. A text that is
        null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
        All rows and other columns are preserved; existing ``lang_pred`` and ``score`` columns are overwritten.
        Texts are not truncated. Empty input gives empty output.
        """
        prediction = map_text_column(
            documents,
            text_col,
            self._verdicts,
            "lang_pred string, score double",
            BATCH_BYTES,
        )
        return documents.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def accepted(
        self,
        documents: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to documents whose total posterior probability over ``languages`` is at least ``min_score``.

        ``languages`` defaults to all the model's languages. Texts without letters are always dropped. If the
        model has no languages, it cannot score the remaining texts and keeps them all.
        """
        lang_ids = [
            lang_id
            for lang_id, lang in enumerate(self.languages)
            if languages is None or lang in languages
        ]

        def is_accepted(texts: pa.Array) -> pa.Array:
            scores = (
                np.exp(self._log_posteriors(texts)[:, lang_ids]).sum(axis=1)
                if self.languages
                else 1
            )
            return pa.array(_has_letter(texts) & (scores >= min_score))

        return documents.filter(
            map_text_column(documents, "text", is_accepted, "boolean", BATCH_BYTES)
        )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _can_occur(piece: bytes) -> bool:
    """Return whether a piece can occur in a lowercased, space-prefixed run of letters."""
    return piece == piece.lower() and all(
        LETTERS[byte] for byte in piece.removeprefix(b" ")
    )
