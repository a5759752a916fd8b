"""Byte-level BPE encoding and decoding for DataFrames of text.

Each task splits megabytes of text into words, deduplicates them, and applies the vocabulary's merges to all
of them in one batch (see :mod:`faultcast.llm.merge_replay`). A word's token ids depend only on that word, so
no shuffle is needed and the result is independent of partitioning.
"""

import base64
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    plain_text,
    slice_by_bytes,
)
from faultcast.llm.merge_replay import Merges, strings_to_buffers, buffers_to_strings
from faultcast.llm.tokens import PRE_TOKEN_PATTERN

# A code point that Unicode will never assign.
_UNASSIGNED = "\uffff"


@cache
def _build_new_unicode_pattern() -> str:
    """Build a pattern matching code points that are assigned in ``regex`` but still unassigned in ``tiktoken``.

    The two libraries use different Unicode versions and would otherwise split words differently at these characters.
    """
    assigned = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unknown", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return f"[{_UNASSIGNED}{encoding.decode(encoding.encode_ordinary(assigned))}]"


def _concat_parts(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the ``parts`` between each pair of consecutive ``bounds`` into one binary value."""
    content, offsets = strings_to_buffers(parts)
    return buffers_to_strings(content, offsets[bounds]).cast(pa.binary())


def _rebatch_texts(
    batches: Iterator[pa.Array], block_bytes: int
) -> Iterator[list[pa.Array]]:
    """Group consecutive texts into blocks of about ``block_bytes`` bytes."""
    block = []
    for texts in batches:
        for chunk in slice_by_bytes(texts, min(block_bytes, 1 << 20)):
            block.append(texts[chunk])
            if sum(array.nbytes for array in block) >= block_bytes:
                yield block
                block = []
    if block:
        yield block


class BpeCodec:
    """BPE tokenizer defined by ``ranks``, which maps byte strings to token ids, and a pre-tokenization ``pattern``.

    Token ids match ``tiktoken`` without special tokens. Merges are applied to ``block_bytes`` of
    text at a time, which bounds task memory without affecting the result.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = PRE_TOKEN_PATTERN,
        block_bytes: int = 16 << 20,
    ):
        self._merges = Merges.of(ranks)
        self._pattern = regex.compile(pattern)
        self._block_bytes = block_bytes
        self._recent = _build_new_unicode_pattern()
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The trailing null is a sentinel for all ids beyond the vocabulary.
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str, **options) -> "BpeCodec":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, **options
        )

    def _split(self, texts: pa.Array) -> Iterator[Iterator[str]]:
        """Pre-tokenize each text into words."""
        masked_texts = pc.replace_substring_regex(texts, self._recent, _UNASSIGNED)
        for text, masked in zip(
            texts.to_pylist(), masked_texts.to_pylist(), strict=True
        ):
            matches = self._pattern.finditer(masked, concurrent=False)
            words = (
                map(regex.Match.group, matches)
                if masked == text
                else (text[m.start() : m.end()] for m in matches)
            )
            yield filter(None, words)

    def _encoded(self, block: list[pa.Array]) -> Iterator[pa.Array]:
        """Yield token ids for each chunk of a block. Texts are stored as word ids until the merges are applied."""
        word_to_id = defaultdict(count().__next__)
        get_word_id = word_to_id.__getitem__
        block_word_ids = [
            [
                np.fromiter(map(get_word_id, words), np.int32)
                for words in self._split(chunk)
            ]
            for chunk in block
        ]
        unique_words = pa.array(list(word_to_id), pa.large_string())
        word_to_id.clear()
        encoded_words = buffers_to_strings(*self._merges.replay(unique_words))
        for chunk_word_ids in block_word_ids:
            yield _concat_parts(
                encoded_words.take(np.concatenate(chunk_word_ids)),
                lengths_to_offsets([len(ids) for ids in chunk_word_ids]),
            )

    def _decoded(self, encoded: pa.Array) -> pa.Array:
        is_valid = pc.equal(pc.bit_wise_and(pc.binary_length(encoded), 3), 0).fill_null(
            False
        )
        content, offsets = strings_to_buffers(pc.if_else(is_valid, encoded, b""))
        tokens = self._tokens.take(
            np.minimum(content.view("<u4"), len(self._tokens) - 1)
        )
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(tokens.is_null()), offsets // 4)
        )
        return pc.if_else(
            pc.and_(is_valid, pa.array(n_unknown == 0)),
            _concat_parts(tokens, offsets // 4),
            None,
        )

    def encode(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each text's token ``ids``, as little-endian unsigned 32-bit integers, and the token count ``n_tokens``.

        Null or empty texts produce no ids, and invalid UTF-8 is read as replacement characters. Texts and words
        are never truncated. When overlapping pairs have the same rank, the leftmost is merged. All rows, including
        duplicates, are preserved with their other columns; existing ``ids`` and ``n_tokens`` columns are
        overwritten. An empty input produces an empty result.
        """

        def encode_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in _rebatch_texts(batches, self._block_bytes):
                yield from self._encoded(block)

        limit_arrow_batch_size(documents.sparkSession)
        encoded_df = documents.withColumn(
            "ids", F.arrow_udf(encode_blocks, "binary")(plain_text(text_col))
        )
        return encoded_df.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))

    def decode(self, encoded_df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode each row's token ids into a binary ``decoded`` column. A partial sequence may end mid-character.

        The result is null if the ids are null, are not a multiple of four bytes long, or include an out-of-vocabulary
        id. All rows are preserved with their other columns; an existing ``decoded`` column is overwritten.
        """

        def decode_batch(batch: pa.Array) -> pa.Array:
            return self._decoded(batch)

        limit_arrow_batch_size(encoded_df.sparkSession)
        return encoded_df.withColumn(
            "decoded", F.arrow_udf(decode_batch, "binary")(ids_col)
        )
