"""Tests for the helpers shared by all text operators."""

import os
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultcast.llm.batches import (
    BATCH_BYTES,
    map_batches,
    slice_by_bytes,
    map_text_column,
)
from faultcast.llm.queries import TOKENIZER
from faultcast.llm.sampling import bounded_sample
from faultcast.llm.tokens import ByteLevelBpe, resolve_vocabulary_path
from faultcast.llm.words import Words
from tests.llm.samples import prose

EDGE_CASE_TEXT = st.text(
    st.sampled_from("ab'sé1 \t\n\x0b\x00\xa0\u2028\U0001f600"), max_size=40
)
DETERMINISTIC_SETTINGS = settings(
    database=None, derandomize=True, deadline=None, max_examples=300
)


@DETERMINISTIC_SETTINGS
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    actual = Words.of(pa.array(["not this one", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    assert (actual.bounds[1:] - actual.bounds[:-1]).tolist() == [
        len(words) for words in expected
    ]
    all_words = [word for words in expected for word in words]
    hashes = actual.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_slice_by_bytes_bounds_slices_without_splitting_texts():
    texts = pa.array(["x" * 5000, None, "", *["y" * 372] * 10])
    batches = [
        texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 1000)
    ]
    assert sum(batches, []) == texts.to_pylist() and max(map(len, batches)) <= 4
    assert slice_by_bytes(texts[:0]) == []


def test_map_text_column_replaces_nulls_and_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8 to simulate corrupt input.
    df = spark.sql("SELECT explode(array(string(X'61FF'), NULL)) AS text")
    decoded = map_text_column(
        df, "text", lambda texts: pa.array(texts.to_pylist()), "string"
    )
    assert df.select(decoded).collect() == [("a\ufffd",), ("",)]


def test_batch_size_is_bounded_for_large_partitions(spark):
    def make_long_texts():
        return (
            spark.newSession()
            .range(0, 300, 1, 1)
            .selectExpr("repeat(string(id % 10), 100000) AS text")
        )

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = make_long_texts()
    size_col = map_text_column(
        df,
        "text",
        lambda texts: pa.array([texts.nbytes] * len(texts)),
        "long",
        slice_bytes=1 << 30,
    )
    for sizes_df in (
        df.select(size_col),
        map_batches(make_long_texts(), get_batch_sizes, "size long"),
    ):
        assert max(sizes_df.collect())[0] < 1.1 * BATCH_BYTES


@pytest.fixture(scope="module")
def tokenizers():
    path = resolve_vocabulary_path(TOKENIZER)
    return ByteLevelBpe.from_file(path).encoder(), Tokenizer.from_file(path)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.one_of(
            EDGE_CASE_TEXT, st.text(), st.just("<|endoftext|>"), st.just(prose(1, 50))
        )
    ).map("".join)
)
def test_fast_encoder_matches_reference_tokenizer(tokenizers, text):
    encode, reference = tokenizers
    assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_encodes_long_whitespace_run(tokenizers):
    assert len(tokenizers[0](" " * 1_100_000 + "a")) == 1_100_000


def test_normalizing_tokenizer_falls_back_to_tokenizers_library():
    path = resolve_vocabulary_path("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    expected = (
        Tokenizer.from_file(path).encode("Hello  World", add_special_tokens=False).ids
    )
    assert ByteLevelBpe.from_file(path).encoder()("Hello  World").tolist() == expected


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), "id", 40).collect() for n in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
