"""Vectorized word splitting and hashing that operates directly on Arrow buffers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from faultcast.llm.batches import BATCH_BYTES, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Word-byte lookup tables: everything except ASCII whitespace, or only ASCII letters and non-ASCII characters.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS = np.array([bytes([byte]).isalpha() or byte >= 0x80 for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive word hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:n_ngrams]
    for shift in range(1, ngram_size):
        combined = mix64(combined * _GAMMA + hashes[shift : shift + n_ngrams])
    return combined


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``. The words of text ``i`` are the slice ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> "Words":
        """Split texts into words, the maximal runs of ``word_bytes``. The texts must not be null."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        # Run the lookup in chunks to limit memory, because NumPy upcasts every index to eight bytes.
        in_word = np.concatenate(
            [
                word_bytes.take(part)
                for part in np.array_split(data, 1 + len(data) // BATCH_BYTES)
            ]
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            offsets,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts,
        )

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_at(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_view[starts] & _BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(blocks + remaining.view(np.uint64) * _GAMMA)

        hashes = hash_at(self.starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        n_tail = (self.lengths[long] - 1) // 8
        offsets = 8 * concat_ranges(1, n_tail)
        tail = hash_at(
            np.repeat(self.starts[long], n_tail) + offsets,
            np.repeat(self.lengths[long], n_tail) - offsets,
        )
        hashes[long] += np.add.reduceat(tail, lengths_to_offsets(n_tail)[:-1])
        return hashes
