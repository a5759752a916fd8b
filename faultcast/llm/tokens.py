"""Public byte-level tokenizer vocabularies, loaded on the driver and serialized with each task."""

import base64
import json
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging bytes.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on runs of about a million characters of the same class.
_FAST_PATH_MAX_CHARS = 250_000


class EncodeFn(Protocol):
    def __call__(self, text: str) -> np.ndarray:
        """Encode text as unsigned 32-bit token ids."""


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_pieces(path: str) -> list[bytes]:
    """Read the token byte strings from a rank file, which has one base64 token and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up back to space and the non-printable bytes. Other bytes represent themselves."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {256 + position: byte for position, byte in enumerate(escaped_bytes)}


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer that reads the ``tokenizers`` JSON format and produces that library's ids.

    If the ids follow merge rank order and there is no normalizer, ``tiktoken`` yields the same ids
    five times as fast, and is used for all but very long texts. Special tokens in a text get their own id.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        return cls(Path(path).read_text(encoding="utf-8"))

    def _by_rank(self) -> tiktoken.Encoding | None:
        spec = json.loads(self.definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            model.get("type") != "BPE"
            or spec["normalizer"]
            or not default_split
            or pre_tokenizer["add_prefix_space"]
        ):
            return None
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            return None
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        symbol_to_byte = _build_symbol_to_byte_map()
        ranks = {
            piece.translate(symbol_to_byte).encode("latin-1"): rank
            for piece, rank in model["vocab"].items()
            if piece not in special
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )

    def encoder(self) -> EncodeFn:
        """Build the encode function. Initialization is relatively slow, so call this once per task."""
        return partial(self._encode, self._by_rank(), [])

    def _encode(
        self,
        fast_encoder: tiktoken.Encoding | None,
        fallback_cache: list[Tokenizer],
        text: str,
    ) -> np.ndarray:
        if fast_encoder and len(text) <= _FAST_PATH_MAX_CHARS:
            return fast_encoder.encode_to_numpy(text, allowed_special="all")
        if not fallback_cache:
            fallback_cache.append(Tokenizer.from_str(self.definition))
        return np.array(
            fallback_cache[0]
            .encode_batch_fast([text], add_special_tokens=False)[0]
            .ids,
            np.uint32,
        )
