"""Tests that the Spark driver holds only one copy of the quality classifier's training sample."""

import pyarrow as pa

from faultcast.llm.quality import build_passage_bags, sample_training_documents
from tests.llm.samples import documents, prose


def test_streams_passages_into_one_buffer_in_sampling_key_order(spark, monkeypatch):
    texts = [prose(n, 5 + 20 * n) for n in range(40)]
    labels_df = spark.range(40).selectExpr("id AS doc_id", "id / 64 AS label")
    collected_tables = []
    original_to_arrow = type(labels_df).toArrow
    monkeypatch.setattr(
        type(labels_df),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    sample = sample_training_documents(
        documents(spark, texts).repartition(3), labels_df, 100, 10_000
    )
    expected = [
        build_passage_bags(pa.array([texts[int(64 * label)]])).instances
        for label in sample["label"].to_pylist()
    ]
    assert len(sample) == 40 and sample["passages"].to_pylist() == [
        bag.tobytes() for bag in expected
    ]
    assert (
        sample["draw"].to_pylist() == sorted(sample["draw"].to_pylist())
        and sample["passages"].num_chunks == 1
    )
    assert sum(table.nbytes for table in collected_tables) < sample.nbytes / 10
