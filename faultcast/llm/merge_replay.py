"""Apply the merges of a byte-level BPE vocabulary to all words in a corpus at once.

Words are stored contiguously as linked lists of tokens, initially one per byte. An inverted index maps each
mergeable token pair to the positions where it occurs. Merges are applied in rank order, each only at its indexed
positions, and only the two pairs adjacent to a merged token are reindexed. The cost is therefore proportional
to the number of bytes, regardless of word length.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Sentinel token for positions merged into their left neighbour, and for the position past a word boundary.
_NONE = -1


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's concatenated bytes and its offsets (each string's start, then the final end)."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`strings_to_buffers`. Offsets are measured in elements of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _recover_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Recover the pair that forms ``token`` by applying lower-ranked merges. Rank files do not store the pair."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"merging in rank order does not lead to the token {token!r}"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@dataclass(frozen=True, eq=False)
class Merges:
    """BPE merge table: the token ID of each byte, the sorted ID ``pairs``, and each pair's merged ID in ``make``."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    make: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Merges":
        """Build the table from token ranks, which are also the IDs. Reject ranks that no merge sequence produces."""
        if missing_bytes := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the vocabulary has no token for {len(missing_bytes)} bytes, such as {missing_bytes[0]}"
            )
        merge_rules = (
            (*_recover_last_merge(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        table = sorted(
            (ranks[left] << 32 | ranks[right], rank)
            for left, right, rank in merge_rules
        )
        # Append a sentinel pair that never occurs so that binary searches always return an in-bounds index.
        pairs, merged_ids = zip(*table, (np.iinfo(np.int64).max, _NONE), strict=True)
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(byte_ids, np.array(pairs), np.array(merged_ids, np.int32))

    def replay(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` into token IDs and offsets (each word's start, then the end). No word may be empty."""
        data, offsets = strings_to_buffers(words)
        corpus = _LinkedWords(self, self.byte_ids[data], offsets)
        rank_order = self.make.argsort()
        for pair, token in zip(
            self.pairs[rank_order].tolist(), self.make[rank_order].tolist(), strict=True
        ):
            if pair in corpus.index:
                corpus.merge(pair, token)
        token_positions = np.flatnonzero(corpus.tokens != _NONE)
        return corpus.tokens[token_positions].astype(
            "<u4"
        ), token_positions.searchsorted(offsets)


class _LinkedWords:
    """Doubly linked lists of tokens, each stored at its first byte. Word boundaries link to one sentinel position.

    ``index`` maps each pair to its positions and uses lazy deletion: when another merge consumes one of an
    entry's tokens, the stale entry remains and is skipped when its pair is processed.
    """

    def __init__(self, merges: Merges, tokens: np.ndarray, offsets: np.ndarray):
        self._mergeable = merges.pairs
        sentinel_pos = len(tokens)
        self.tokens = np.append(tokens, np.int32(_NONE))
        positions = np.arange(sentinel_pos + 1, dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets[:-1]] = self._after[offsets[1:] - 1] = self._after[
            sentinel_pos
        ] = sentinel_pos
        self.index: dict[int, list[np.ndarray]] = defaultdict(list)
        for chunk in np.array_split(positions, 1 + (sentinel_pos >> 18)):
            self._enter(chunk)

    def _pairs_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.tokens[positions].astype(np.int64) << 32
            | self.tokens[self._after[positions]]
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions``."""
        pairs = self._pairs_at(positions)
        order = pairs.argsort()
        pairs, positions = pairs[order], positions[order]
        bounds = np.concatenate(
            [[0], np.flatnonzero(pairs[1:] != pairs[:-1]) + 1, [len(pairs)]]
        )
        unique_pairs = pairs[bounds[:-1]]
        matches = np.flatnonzero(
            self._mergeable[self._mergeable.searchsorted(unique_pairs)] == unique_pairs
        )
        for pair, start, end in np.column_stack(
            [unique_pairs[matches], bounds[matches], bounds[matches + 1]]
        ).tolist():
            self.index[pair].append(positions[start:end])

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlaps in sorted positions (e.g. a repeated letter) by keeping alternate pairs from the left."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def merge(self, pair: int, token: int) -> None:
        """Merge the remaining occurrences of ``pair`` into ``token`` and index the new adjacent pairs."""
        positions = np.concatenate(self.index.pop(pair))
        left = self._leftmost(np.sort(positions[self._pairs_at(positions) == pair]))
        if not len(left):
            return
        right = self._after[left]
        following = self._after[right]
        self.tokens[left], self.tokens[right] = token, _NONE
        self._after[left], self._before[following] = following, left
        preceding = self._before[left]
        self._enter(np.concatenate([left, preceding[self.tokens[preceding] != token]]))
