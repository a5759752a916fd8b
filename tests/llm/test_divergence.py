"""Test the divergence audit against a pure-Python reference that uses arbitrary-precision integers."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from faultcast.llm import divergence
from faultcast.llm.divergence import DivergenceAudit, count_terms
from faultcast.session import create_local_df
from tests.llm.samples import add_conflicting_columns, prose

AUDIT = DivergenceAudit(least_documents=3, top_terms=4)


def table(spark, rows):
    df = create_local_df(spark, rows, "lang string, source string, text string")
    return add_conflicting_columns(df, "term", "n", "shard", "part", "value", "rank")


def compute_reference_divergences(
    rows: list[tuple], audit: DivergenceAudit
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall("[a-z\x80-\U0010ffff]+", text.encode().lower().decode())
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    result = []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, n in doc_freqs[lang].items() if n >= audit.least_documents
        ]

        def compute_probabilities(
            counts: Counter, vocabulary: list[str] = vocabulary
        ) -> dict[str, int]:
            total = sum(counts[term] + 5 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary
            }

        q, p = compute_probabilities(sum(counts_by_source.values(), Counter())), {
            source: compute_probabilities(counts)
            for source, counts in counts_by_source.items()
        }
        for source, source_probs in p.items():
            l1_distances = {
                other: sum(
                    abs(source_probs[term] - p[other][term]) for term in vocabulary
                )
                for other in p
                if other != source
            }
            terms = {
                term: source_probs[term] - q[term]
                for term in vocabulary
                if counts_by_source[source][term] and source_probs[term] > q[term]
            }
            for part, values, limit in (
                ("pair", l1_distances, None),
                ("term", terms, audit.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(result)


def make_corpus() -> list[tuple]:
    rows = [
        (lang, f"s{n % 7 % 5}", prose(n, 5 + n, lang))
        for n, lang in enumerate(["en", "de", "en"] * 20)
    ]
    rows += [
        ("en", "mute", None),
        ("en", "digits", "12 + 3"),
        ("en", None, "THE the\0Éa éa"),
        ("en", "", ""),
    ]
    rows += [("en", "ties", "zz yy \uffff \U0001f600 a\xa0b xx_Éa")] * 3
    rows += [
        (None, "a", "seen once"),
        ("", "b", None),
        ("alone", "a", "w"),
        ("de", "long", prose(1, 250_000, "de")),
    ]
    return rows


@pytest.mark.parametrize(
    "audit", [AUDIT, replace(AUDIT, shard_terms=16, block_sources=3)]
)
def test_report_matches_reference_regardless_of_sharding(tight, monkeypatch, audit):
    monkeypatch.setattr(divergence, "_HELD_COUNTS", 40 * audit.shard_terms)
    rows = make_corpus() + [(f"lang{n}", "a", "w") for n in range(8)]
    assert sorted(
        audit.report(table(tight, rows).repartition(3)).collect()
    ) == compute_reference_divergences(rows, audit)


def test_report_matches_hand_computed_example(spark):
    rows = [("x", "a", "up up Up down"), ("x", "b", "down")]
    assert sorted(
        DivergenceAudit(least_documents=1, smoothing=1, digits=2)
        .report(table(spark, rows))
        .collect()
    ) == [
        ("x", "a", "pair", "b", 66, 1),
        ("x", "a", "term", "up", 9, 1),
        ("x", "b", "pair", "a", 66, 1),
        ("x", "b", "term", "down", 24, 1),
    ]


def test_filters_terms_by_document_frequency_not_term_frequency(spark):
    rows = [("x", "a", "loud loud loud wide"), ("x", "b", "wide"), ("y", "a", "loud")]
    assert sorted(count_terms(table(spark, rows), 2).collect()) == [
        ("x", "a", "wide", 1, 2),
        ("x", "b", "wide", 1, 2),
    ]


def test_probabilities_are_exact_for_large_counts():
    counts = [0, 10**10 + 7, 3 * 10**14 + 1]
    total = 9 * 10**14 + 11
    expected = [1 + 10**9 * (count + 5) // (total + 5 * 1000) for count in counts]
    assert AUDIT.probabilities(np.array(counts), total, 1000).tolist() == expected


def test_empty_input_returns_no_rows(spark):
    assert AUDIT.report(table(spark, [])).collect() == []
