"""Tests for the quality classifier: gradients, reference scores and held-out accuracy. Junk texts are synthetic."""

import math
import re
import string
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from faultcast.llm.attention import Bags, GatedAttention
from faultcast.llm.quality import (
    PASSAGE_WORDS,
    QualityModel,
    build_passage_bags,
    sample_training_documents,
)
from faultcast.llm.words import Words
from faultcast.session import create_local_df
from tests.llm.samples import add_conflicting_columns, documents, junk, prose, records


def make_text(seed: int, n_passages: int, junk_index: int | None) -> str:
    return " ".join(
        (junk if n == junk_index else prose)(seed * 5000 + n, PASSAGE_WORDS)
        for n in range(n_passages)
    )


def compute_reference_passage_features(text: str) -> list[list[float]]:
    """Compute the relative-frequency features of each passage without vectorization."""

    def compute_frequencies(items, values) -> list[float]:
        return [items.count(value) / max(len(items), 1) for value in values]

    def compute_duplicate_ratio(items: list) -> float:
        return (len(items) - len(set(items))) / max(len(items), 1)

    text_bytes = text.encode()
    word_matches = list(re.finditer(rb"\S+", text_bytes))
    n_passages = max(math.ceil(len(word_matches) / PASSAGE_WORDS), 1)
    passages = [
        [
            match
            for n, match in enumerate(word_matches)
            if n * n_passages // len(word_matches) == index
        ]
        for index in range(n_passages)
    ]
    offsets = [0, *[passage[0].start() for passage in passages[1:]], len(text_bytes)]
    trigrams = [
        tuple(match[0] for match in word_matches[n : n + 3])
        for n in range(len(word_matches) - 2)
    ]
    char_classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        ".,",
        " \n",
    )
    feature_rows = []
    for index, passage in enumerate(passages):
        passage_bytes, words = text_bytes[offsets[index] : offsets[index + 1]], [
            match[0] for match in passage
        ]
        buckets = [int(Words.of(pa.array([word])).hashes()[0]) % 256 for word in words]
        features = compute_frequencies(passage_bytes, range(256)) + [
            sum(compute_frequencies(passage_bytes, chars.encode()))
            for chars in char_classes
        ]
        features += compute_frequencies(
            [min(len(word), 16) for word in words], range(1, 17)
        ) + compute_frequencies(buckets, range(256))
        feature_rows.append(
            [
                *features,
                compute_duplicate_ratio(words),
                compute_duplicate_ratio(trigrams),
                len(words) / PASSAGE_WORDS,
            ]
        )
    return feature_rows


def compute_reference_score(network: GatedAttention, passages: np.ndarray) -> float:
    (
        encoder_weights,
        encoder_bias,
        signal_weights,
        gate_weights,
        attention_weights,
        logit_weights,
        (logit_bias,),
    ) = network._weights()
    weighted_sum = total_weight = 0
    for passage in passages:
        encoded = np.tanh(
            (passage - network.centre) / network.scale @ encoder_weights + encoder_bias
        )
        weight = math.exp(
            np.tanh(encoded @ signal_weights)
            / (1 + np.exp(-encoded @ gate_weights))
            @ attention_weights
        )
        weighted_sum = weighted_sum + weight * encoded
        total_weight = total_weight + weight
    return 1 / (
        1 + math.exp(-(weighted_sum / total_weight @ logit_weights + logit_bias))
    )


def labels(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, label int"), "text", "draw"
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    """Fit a model on document-level labels only. Every third document contains one junk passage."""
    texts = [
        make_text(n, 1 + n % 7, None if n % 3 else n % 5 % (1 + n % 7))
        for n in range(300)
    ]
    label_rows = [
        *((n, int(n % 3 > 0)) for n in range(300)),
        (1, 1),
        (None, 0),
        (2, None),
        (300, 0),
        (999, 0),
    ]
    return QualityModel.fit(
        add_conflicting_columns(documents(spark, [*texts, None]), "label", "bag"),
        labels(spark, label_rows),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    targets = np.array([1.0, 0, 1])
    network = GatedAttention.fit(bags, targets, least_scale=1, steps=0)
    network = replace(network, parameters=rng.normal(0, 0.4, len(network.parameters)))

    def compute_loss(parameters: np.ndarray) -> float:
        return np.logaddexp(
            0,
            (1 - 2 * targets)
            * replace(network, parameters=parameters).pool(bags).logits,
        ).mean()

    steps = 1e-6 * np.eye(len(network.parameters))
    numerical_gradient = [
        (
            compute_loss(network.parameters + step)
            - compute_loss(network.parameters - step)
        )
        / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        network.gradient(bags, targets), numerical_gradient, atol=1e-7
    )


def test_passage_features_are_independent_of_batching():
    texts = ["", " \n", prose(1, 65), "one", "", "  " + prose(2, 640) + " ", ""]
    batched_bags = build_passage_bags(pa.array(texts))
    assert batched_bags.sizes.tolist() == [1, 1, 2, 1, 1, 10, 1]
    np.testing.assert_array_equal(
        batched_bags.instances,
        np.vstack([build_passage_bags(pa.array([t])).instances for t in texts]),
    )


def test_attention_locates_junk_passage_in_held_out_documents(spark, model):
    junk_indices = [None if n % 2 else n % 6 for n in range(80)]
    scored_rows = records(
        model.score(
            documents(
                spark,
                [
                    make_text(1000 + n, 6, junk_index)
                    for n, junk_index in enumerate(junk_indices)
                ],
            )
        )
    )
    assert [row["score"] >= 0.7 for row in scored_rows] == [
        junk_index is None for junk_index in junk_indices
    ]
    assert [np.argmax(row["attention"]) for row in scored_rows[::2]] == junk_indices[
        ::2
    ]


def test_last_passage_of_long_text_affects_score(spark, model):
    clean_row, corrupted_row = records(
        model.score(
            documents(spark, [make_text(7, 3000, None), make_text(7, 3000, 2999)])
        )
    )
    assert (
        clean_row["score"] > max(0.7, corrupted_row["score"])
        and np.argmax(corrupted_row["attention"]) == 2999
    )


def test_scores_match_reference_regardless_of_chunk_boundaries(
    spark, model, monkeypatch
):
    texts = [
        "",
        " \n",
        "one",
        "two wörds",
        make_text(3, 7, 5) + " end",
        "  " + (prose(2, 50) + "\t") * 9,
        "",
        "x" * 999,
    ]
    scores = [row.score for row in model.score(documents(spark, texts)).collect()]
    monkeypatch.setattr("faultcast.llm.quality._RUN_PASSAGES", 3)
    monkeypatch.setattr("faultcast.llm.quality.SLICE_BYTES", 100)
    bags = build_passage_bags(pa.array(texts))
    unquantized_features = 255 * np.sqrt(
        [row for text in texts for row in compute_reference_passage_features(text)]
    )
    np.testing.assert_allclose(bags.instances, unquantized_features, atol=0.5001)
    expected = [
        compute_reference_score(model.network, bag)
        for bag in np.split(bags.instances, bags.sizes.cumsum()[:-1])
    ]
    np.testing.assert_allclose(scores, expected, atol=1e-9)
    np.testing.assert_allclose(
        model._verdicts(pa.array(texts)).field("score"), expected, atol=1e-9
    )


def test_peak_memory_is_a_small_multiple_of_text_size(model):
    texts = pa.array([((prose(1, 20_000) + " ") * 250)[:20_000_000]])
    tracemalloc.start()
    try:
        model._verdicts(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * texts.nbytes


def test_handles_nulls_duplicates_and_empty_input(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, prose(5, 90)),
        (2, prose(5, 90)),
        (3, junk(5, 90)),
    ]
    documents_df = add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string"), "score"
    )
    scores = [row["score"] for row in records(model.score(documents_df))]
    assert (
        scores[0] == scores[1]
        and scores[2] == scores[3]
        and all(0 <= score <= 1 for score in scores)
    )
    assert (
        model.accepted(documents_df.filter("doc_id > 1"), 0.7).collect()
        == [(*rows[2], "clash")] * 2
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("known", "expected"), [([], 1), ([(0, 0), (1, None)], 0)])
def test_empty_or_single_class_labels_give_constant_score(spark, known, expected):
    documents_df = documents(spark, ["some text", None])
    assert [
        row.score
        for row in QualityModel.fit(documents_df, labels(spark, known))
        .score(documents_df)
        .collect()
    ] == [expected] * 2


def test_training_sample_respects_document_and_passage_limits(spark):
    documents_df = documents(
        spark, [make_text(n, 3 if n else 50, None) for n in range(20)]
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(20)])
    assert (
        sample_training_documents(
            documents_df, labels_df, max_documents=4, max_passages=999
        ).num_rows
        == 4
    )
    assert (
        sample_training_documents(
            documents_df, labels_df, max_documents=99, max_passages=20
        )["n_passages"].to_pylist()
        == [3] * 6
    )
