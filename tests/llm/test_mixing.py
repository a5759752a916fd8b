"""Tests for data mixing against reference implementations of budget redistribution and key-ordered sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultcast.llm.mixing import (
    DataMixture,
    prose_weight,
    allocate_source_targets,
    cyclic_weights,
)
from faultcast.session import create_local_df
from tests.llm.samples import add_conflicting_columns, documents, junk, prose

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = cyclic_weights([3, 1, 2])


def redistribute_budget(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_epochs: int
) -> np.ndarray:
    limits = sizes * max_epochs
    is_capped = np.zeros(len(sizes), bool)
    while not is_capped.all():
        targets = np.where(
            is_capped,
            limits,
            (budget - limits[is_capped].sum()) * weights / weights[~is_capped].sum(),
        )
        if not (targets > limits).any():
            return targets
        is_capped |= targets > limits
    return limits


@pytest.mark.parametrize("share", [0.01, 1.9, 5])
def test_targets_match_iterative_redistribution(tight, share):
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 8, 60) ** 3
    weights = rng.integers(1, 4, 60).astype(float)
    rows = zip(range(60), sizes.tolist(), weights.tolist(), strict=True)
    sources_df = create_local_df(
        tight, rows, "source long, source_size long, weight double"
    )
    actual = sorted(
        allocate_source_targets(sources_df, share * sizes.sum(), 2).collect()
    )
    assert [row.target for row in actual] == pytest.approx(
        redistribute_budget(sizes, weights, share * sizes.sum(), 2)
    )


def test_takes_full_epochs_then_fills_remainder_by_lowest_sampling_key(spark, tight):
    source_names = ["B", "a", "\uffff", "\U0001f600", None]
    rows = [(n, source_names[max(n % 8 - 3, 0)], prose(n, n % 23)) for n in range(400)]
    documents_df = add_conflicting_columns(
        create_local_df(tight, rows, DOCUMENTS_SCHEMA),
        "size",
        "weight",
        "quality",
        "_id",
        "n_rows",
    )
    decisions = (
        DataMixture(documents_df, WEIGHTS, 1.5, 2)
        .decisions()
        .toPandas()
        .sort_values("sampling_key", ignore_index=True)
    )
    sizes = np.array(
        [
            sum(len(text.split()) for _, source, text in rows if source == name)
            for name in source_names
        ]
    )
    targets = redistribute_budget(
        sizes, np.array([3, 1, 2, 3, 1]), 1.5 * sizes.sum(), 2
    )
    assert len(decisions) == 400
    for name, size, target in zip(source_names, sizes, targets, strict=True):
        source_rows = decisions[decisions.source.isin([name]) & (decisions["size"] > 0)]
        assert set(source_rows.source_size) == {
            size
        } and source_rows.target.to_numpy() == pytest.approx(target)
        epochs, remainder = divmod(target, size)
        assert (
            source_rows.copies
            == epochs
            + (source_rows["size"].cumsum() - source_rows["size"] / 2 <= remainder)
        ).all()
        assert abs(source_rows.taken.sum() - target) <= 11
    reordered_decisions = (
        DataMixture(
            create_local_df(spark, rows[::-1], DOCUMENTS_SCHEMA).repartition(3),
            WEIGHTS,
            1.5,
            2,
        )
        .decisions()
        .toPandas()
    )
    assert reordered_decisions.sort_values("sampling_key", ignore_index=True).equals(
        decisions
    )


def test_quality_weights_determine_sampling_probability(spark):
    documents_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'web' AS source", "'word' AS text"
    )
    quality = F.expr(
        "element_at(array(1D, 3D, 0D, NULL, double('NaN')), int(doc_id % 5) + 1)"
    )
    sample_counts = Counter(
        row.doc_id % 5
        for row in DataMixture(documents_df, WEIGHTS, 0.1, 2, quality=quality)
        .documents()
        .collect()
    )
    assert sample_counts.total() == 2000 and sample_counts.keys() == {0, 1}
    assert np.log(1 - sample_counts[1] / 4000) / np.log(
        1 - sample_counts[0] / 4000
    ) == pytest.approx(3, rel=0.15)


def test_prose_gets_higher_weight_than_symbols(spark):
    weights = (
        documents(spark, [prose(1, 50), None, "", junk(1, 50)])
        .select(prose_weight())
        .collect()
    )
    assert weights[:3] == [(1,)] * 3 and 0 < weights[3][0] < 0.2


def test_handles_nulls_duplicates_and_long_text(spark):
    rows = [(1, "a", "one two")] * 250 + [
        (None, "a", "one two"),
        (2, "a", None),
        (2, "a", " "),
        (None, "b", ""),
    ]
    rows += [(3, None, "word\x0b" * 100_000)]
    documents_df = add_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), "_row", "_n", "_id"
    )
    mixture = DataMixture(
        documents_df,
        lambda sources_df: sources_df.withColumn(
            "weight", F.expr("greatest(source_size, 1D)")
        ),
        1.25,
        2,
    )
    decisions = mixture.decisions().toPandas()
    assert (
        len(decisions) == len(rows)
        and (decisions.taken[decisions["size"] == 0] == 0).all()
    )
    assert decisions.groupby("source", dropna=False).taken.sum().tolist() == [
        628,
        0,
        100_000,
    ]
    mixed_df = mixture.documents()
    assert mixed_df.columns == documents_df.columns and Counter(
        row.source for row in mixed_df.collect()
    ) == {"a": 314, None: 1}


def test_empty_input_returns_empty_mixture(spark):
    mixture = DataMixture(create_local_df(spark, [], DOCUMENTS_SCHEMA), WEIGHTS, 1.5, 2)
    assert mixture.decisions().collect() == mixture.documents().collect() == []
