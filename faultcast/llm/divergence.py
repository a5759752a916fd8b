"""Measure word distribution divergence between sources of a language and find each source's distinctive terms.

1. Arrow kernels tokenize and count the texts map-side, so that only partial counts are shuffled.
2. The counts are aggregated by term and filtered by a minimum document frequency per language.
3. The remaining counts are partitioned into columnar *shards*: a bounded set of terms by two bounded source blocks.
   Each shard converts its counts to probabilities and emits partial distances and its most distinctive terms.

All arithmetic is on integers, so the result does not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from faultcast.functions.sql import aggregate
from faultcast.llm.batches import map_batches, plain_text, concat_ranges, slice_by_bytes
from faultcast.operators.joins import Lookup
from faultcast.session import shuffle_partitions
from faultcast.storage import materialize, spool

# Term delimiters: every ASCII character that is not a letter.
_SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

_GROUP = ["lang", "source"]
_SHARD = ["lang", "shard", "low_block", "high_block"]
_COUNTS = "lang string, source string, term string, n long, n_documents long"
_FINDINGS = "lang string, source string, part string, item string, value long"
# Number of buffered rows at which a task merges and flushes its partial counts.
_HELD_COUNTS = 1 << 20


def _sum_counts(counts: pa.Table, keys: list[str]) -> pa.Table:
    sums = counts.group_by(keys, use_threads=False).aggregate(
        [("n", "sum"), ("n_documents", "sum")]
    )
    return sums.rename_columns({"n_sum": "n", "n_documents_sum": "n_documents"})


def _count_batch_terms(documents: pa.RecordBatch) -> pa.Table:
    """Compute the term frequency and document frequency for each group and term in a batch."""
    tokens = pc.split_pattern_regex(pc.ascii_lower(documents["text"]), _SEPARATORS)
    terms = pc.dictionary_encode(tokens.flatten())
    occurrences = pa.table(
        {"row": pc.list_parent_indices(tokens), "term": terms.indices}
    )
    freqs = occurrences.group_by(["row", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    encoded = {name: pc.dictionary_encode(documents[name]) for name in _GROUP}
    by_document = {
        name: codes.indices.take(freqs["row"]) for name, codes in encoded.items()
    }
    by_document |= {
        "term": freqs["term"],
        "n": freqs["count_all"],
        "n_documents": np.ones(len(freqs), np.int64),
    }
    counts = _sum_counts(pa.table(by_document), [*_GROUP, "term"])
    decoded = {
        name: codes.dictionary.take(counts[name])
        for name, codes in (encoded | {"term": terms}).items()
    }
    counts = pa.table(
        decoded | {"n": counts["n"], "n_documents": counts["n_documents"]}
    )
    return counts.filter(pc.not_equal(counts["term"], ""))


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"]):
            buffer.append(_count_batch_terms(batch[batch_slice]))
            if sum(map(len, buffer)) >= _HELD_COUNTS:
                yield from _sum_counts(
                    pa.concat_tables(buffer), [*_GROUP, "term"]
                ).to_batches()
                buffer = []
    if buffer:
        yield from _sum_counts(pa.concat_tables(buffer), [*_GROUP, "term"]).to_batches()


def count_terms(documents: DataFrame, least_documents: int = 1) -> DataFrame:
    """Count occurrences ``n`` per ``lang``, ``source`` and ``term``, with the language-wide count as ``lang_n``.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Terms that appear in fewer than
    ``least_documents`` of a language's documents are dropped.
    """
    partial = map_batches(
        documents.select(*map(plain_text, [*_GROUP, "text"])),
        _count_partition_terms,
        _COUNTS,
    )
    by_term = partial.repartition(
        shuffle_partitions(documents.sparkSession), "lang", "term"
    )
    merged = aggregate(
        by_term, [*_GROUP, "term"], {"n": "sum(n)", "n_documents": "sum(n_documents)"}
    )
    lang_sum_exprs = [
        f"sum({name}) OVER (PARTITION BY term, lang) AS lang_{name}"
        for name in ("n", "n_documents")
    ]
    frequent_terms = merged.selectExpr("*", *lang_sum_exprs).filter(
        F.col("lang_n_documents") >= least_documents
    )
    return frequent_terms.select(*_GROUP, "term", "n", "lang_n")


@dataclass(frozen=True)
class DivergenceAudit:
    """Compare word distributions over terms that appear in at least ``least_documents`` of a language's documents.

    Given a vocabulary of ``V`` terms, a term with ``n`` of a group's ``N`` in-vocabulary occurrences has probability
    ``1 + floor(10^digits * (n + smoothing) / (N + smoothing * V))``. A task holds about ``shard_terms`` terms
    for twice ``block_sources`` sources; neither setting affects the result.
    """

    least_documents: int = 30
    smoothing: int = 5
    digits: int = 9
    top_terms: int = 50
    shard_terms: int = 1024
    block_sources: int = 256

    def report(self, documents: DataFrame) -> DataFrame:
        """Audit ``documents`` (``lang``, ``source``, ``text``) and return ``part``, ``item``, ``value`` and ``rank``.

        For each language and source, the ``pair`` part lists every other source of the language with the L1
        distance between their distributions. The ``term`` part lists the source's ``top_terms`` terms whose
        probability most exceeds the language-wide probability. Rows are ranked by descending value, then by item.

        A null text, language or source is treated as an empty string. A source with no in-vocabulary terms has a
        uniform distribution, and all distances are 0 in a language with an empty vocabulary. Texts are not
        truncated and rows are not deduplicated. Other columns are ignored, and empty input returns no rows.
        """
        counts = spool(count_terms(documents, self.least_documents))
        zero_counts = documents.select(*map(plain_text, _GROUP), F.lit(0).alias("n"))
        groups = materialize(
            aggregate(
                zero_counts.union(counts.select(*_GROUP, "n")),
                _GROUP,
                {"total": "sum(n)"},
            )
        )
        lang_stats = self._languages(counts, groups)
        shards = self._in_shards(
            counts, lang_stats, "pmod(xxhash64(term), n_shards)", "term", "n", "lang_n"
        )
        member_columns = ("block", "total", "lang_total", "n_terms")
        members = self._in_shards(
            groups, lang_stats, "explode(sequence(0L, n_shards - 1))", *member_columns
        )
        results = materialize(
            shards.cogroup(members).applyInArrow(
                lambda a, b: self._findings(a, b), _FINDINGS
            )
        )
        rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
        pairs = aggregate(
            results.filter("part = 'pair'"),
            [*_GROUP, "part", "item"],
            {"value": "sum(value)"},
        )
        terms = (
            results.filter("part = 'term'")
            .selectExpr("*", rank_expr)
            .filter(F.col("rank") <= self.top_terms)
        )
        return pairs.selectExpr("*", rank_expr).union(terms)

    def _languages(self, counts: DataFrame, groups: DataFrame) -> Lookup:
        """Build a lookup of each language's size and its number of term shards and source blocks."""
        totals = {
            "lang_total": "sum(total)",
            "n_blocks": f"ceil(count(*) / {self.block_sources})",
        }
        term_stats = aggregate(
            counts, ["lang"], {"n_terms": "count(DISTINCT term)", "n_rows": "count(*)"}
        )
        lang_stats = (
            aggregate(groups, ["lang"], totals)
            .join(term_stats, "lang", "left")
            .fillna(0)
        )
        n_shards = F.expr(f"greatest(ceil(n_terms / {self.shard_terms}), 1)")
        return Lookup.of(lang_stats.withColumn("n_shards", n_shards), ["lang"])

    @staticmethod
    def _in_shards(
        rows: DataFrame, lang_stats: Lookup, shard_expr: str, *columns: str
    ) -> GroupedData:
        """Group rows by shard, replicating each row to every block pair that includes its source's block."""
        block_expr = "pmod(xxhash64(source), n_blocks)"
        assigned = lang_stats.matched(rows).selectExpr(
            "*", f"{shard_expr} AS shard", f"{block_expr} AS block"
        )
        paired = assigned.selectExpr(
            "*", "explode(sequence(0L, n_blocks - 1)) AS other"
        )
        tiled = paired.withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        projected = tiled.select(*_SHARD, "source", *columns)
        return projected.repartition(
            shuffle_partitions(rows.sparkSession), *_SHARD
        ).groupBy(*_SHARD)

    def probabilities(
        self, counts: np.ndarray | int, totals: np.ndarray | int, n_terms: int
    ) -> np.ndarray:
        """Compute smoothed fixed-point probabilities, using long division to avoid int64 overflow on large corpora."""
        divisors = np.maximum(totals + self.smoothing * n_terms, 1)
        quotients, remainders = np.divmod(counts + self.smoothing, divisors)
        for _ in range(self.digits):
            digit, remainders = np.divmod(10 * remainders, divisors)
            quotients = 10 * quotients + digit
        return 1 + quotients

    def _findings(self, counts: pa.Table, members: pa.Table) -> pa.Table:
        """Compute a shard's partial distances, plus distinctive terms if the shard pairs a block with itself."""
        (shard,) = members.slice(0, 1).to_pylist()
        rows = pc.index_in(counts["source"], members["source"]).to_numpy()
        source_probs = self.probabilities(
            counts["n"].to_numpy(), members["total"].to_numpy()[rows], shard["n_terms"]
        )
        lang_probs = self.probabilities(
            counts["lang_n"].to_numpy(), shard["lang_total"], shard["n_terms"]
        )
        scores = pa.table(
            {
                "row": rows,
                "item": counts["term"],
                "own": source_probs,
                "value": source_probs - lang_probs,
            }
        )
        parts = {"pair": self._distances(scores, members, shard)}
        if shard["low_block"] == shard["high_block"]:
            parts["term"] = self._most_telling(scores)
        results = pa.concat_tables(parts.values())
        group = {
            "lang": pa.repeat(shard["lang"], len(results)),
            "source": members["source"].take(results["row"]),
        }
        part_names = pa.concat_arrays(
            [pa.repeat(name, len(part)) for name, part in parts.items()]
        )
        return pa.table(
            group
            | {"part": part_names, "item": results["item"], "value": results["value"]}
        )

    def _distances(self, scores: pa.Table, members: pa.Table, shard: dict) -> pa.Table:
        """Compute the partial L1 distance for each pair of distinct sources across the shard's two blocks."""
        terms = pc.dictionary_encode(scores["item"].combine_chunks())
        unseen = self.probabilities(0, members["total"].to_numpy(), shard["n_terms"])
        matrix = np.repeat(unseen[:, None], len(terms.dictionary), axis=1)
        matrix[scores["row"].to_numpy(), terms.indices.to_numpy()] = scores[
            "own"
        ].to_numpy()
        distances = np.array([np.abs(matrix - row).sum(axis=1) for row in matrix])
        # Shard 0 adds a baseline with every term unseen in both sources; each shard subtracts it for its own terms.
        distances += (
            shard["n_terms"] * (shard["shard"] == 0) - matrix.shape[1]
        ) * np.abs(unseen[:, None] - unseen)
        blocks = members["block"].to_numpy()
        in_block_pair = (
            blocks[:, None] + blocks == shard["low_block"] + shard["high_block"]
        )
        left, right = np.nonzero(in_block_pair & ~np.eye(len(blocks), dtype=bool))
        rows = pa.array(left, scores["row"].type)
        return pa.table(
            {
                "row": rows,
                "item": members["source"].take(right),
                "value": distances[left, right],
            }
        )

    def _most_telling(self, scores: pa.Table) -> pa.Table:
        sort_keys = [
            ("row", "ascending"),
            ("value", "descending"),
            ("item", "ascending"),
        ]
        ranked = (
            scores.drop_columns("own")
            .filter(pc.greater(scores["value"], 0))
            .sort_by(sort_keys)
        )
        return ranked.filter(
            concat_ranges(0, np.bincount(ranked["row"].to_numpy())) < self.top_terms
        )
