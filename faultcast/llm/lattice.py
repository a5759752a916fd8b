"""Segmentation lattices over a subword vocabulary, with forward-backward inference.

Under a unigram model, a segmentation's probability is the product of its pieces' probabilities. The forward
algorithm sums these over every segmentation; with the backward pass it gives each piece's expected count
(Kudo, 2018). The computation is vectorized across words and advances one byte position at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from faultcast.llm.batches import lengths_to_offsets

# Sentinel piece ids: bytes that match no piece, and a padding transition with probability 1 past the end of a word.
_NO_PIECE, _PADDING = -1, -2
_CHUNK_BYTES = 8192


class PieceTrie:
    """An array-backed trie of subword pieces. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]])
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        # A node's children occupy a contiguous range of the table, from its lowest next byte to its highest.
        min_bytes = np.full(len(prefixes), 255)
        max_bytes = np.full(len(prefixes), -1)
        np.minimum.at(min_bytes, parents, last_bytes)
        np.maximum.at(max_bytes, parents, last_bytes)
        offsets = lengths_to_offsets(np.maximum(max_bytes - min_bytes + 1, 0))
        self._lowest = min_bytes.astype(np.int16)
        self._highest = max_bytes.astype(np.int16)
        self._base = (offsets[:-1] - min_bytes).astype(np.int32)
        self._children = np.zeros(offsets[-1], np.int32)
        self._children[self._base[parents] + last_bytes] = np.arange(1, len(prefixes))
        self.piece_at = np.full(len(prefixes), _NO_PIECE, np.int32)
        self.piece_at[[prefix_to_node[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or 0 if there is none. The root is node 0."""
        in_range = (self._lowest[nodes] <= next_bytes) & (
            next_bytes <= self._highest[nodes]
        )
        return (
            self._children.take(self._base[nodes] + next_bytes, mode="clip") * in_range
        )


class Lattice:
    """Segmentation lattice for a batch of short words. ``word_bytes`` has a column per word, with arbitrary padding."""

    def __init__(self, trie: PieceTrie, word_bytes: np.ndarray, lengths: np.ndarray):
        self._lengths = lengths
        self._ends = lengths, np.arange(len(lengths))
        self._arcs = []
        for start in range(lengths.max(initial=0)):
            words = np.flatnonzero(lengths > start)
            nodes, end = np.zeros(len(words), np.int32), start
            while len(words):
                nodes = trie.step(nodes, word_bytes[end].take(words))
                end += 1
                pieces = trie.piece_at[nodes]
                if len(matched := np.flatnonzero(pieces >= 0)):
                    self._arcs.append((start, end, words[matched], pieces[matched]))
                active = np.flatnonzero((nodes > 0) & (lengths[words] > end))
                words, nodes = words[active], nodes[active]

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        alpha = np.zeros((self._lengths.max(initial=0) + 1, len(self._lengths)))
        alpha[0] = 1
        for start, end, words, pieces in self._arcs:
            alpha[end][words] += alpha[start].take(words) * probabilities.take(pieces)
        return alpha

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for a single model or one per row."""
        return np.log(
            np.apply_along_axis(
                lambda model: self._forward(model)[self._ends], -1, probabilities
            )
        )

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``frequencies``."""
        alpha = self._forward(probabilities)
        beta = np.zeros_like(alpha)
        beta[self._ends] = frequencies / alpha[self._ends]
        counts = np.zeros(len(probabilities))
        for start, end, words, pieces in reversed(self._arcs):
            arc_beta = probabilities.take(pieces) * beta[end].take(words)
            beta[start][words] += arc_beta
            np.add.at(counts, pieces, alpha[start].take(words) * arc_beta)
        return counts


class ScaledLattice:
    """A scaled variant of :class:`Lattice` for long words whose probability would underflow a double.

    Each forward sum is stored relative to the previous one, and a word's probability is the product of these ratios.
    Pieces are looked up one chunk at a time, and contributions past the end of a chunk carry over to the next.
    """

    def __init__(self, trie: PieceTrie, word_bytes: np.ndarray, lengths: np.ndarray):
        self._trie = trie
        self._spelling = word_bytes
        self._lengths = lengths
        positions = range(lengths.max())
        chunk_size = max(_CHUNK_BYTES // len(lengths), 1)
        self._stretches = [
            positions[start : start + chunk_size] for start in positions[::chunk_size]
        ]

    def _pieces(self, chunk: range) -> np.ndarray:
        """Return the ids of the pieces that start in a chunk, indexed by start, length and word."""
        in_word = np.array(chunk)[:, None] < self._lengths
        starts, words = np.nonzero(in_word)
        nodes = np.zeros(len(words), np.int32)
        pieces_by_length = []
        while len(words):
            positions = chunk.start + starts + len(pieces_by_length)
            nodes = self._trie.step(nodes, self._spelling[positions, words])
            pieces_by_length.append(np.full(in_word.shape, _NO_PIECE))
            pieces_by_length[-1][starts, words] = self._trie.piece_at[nodes]
            active = (nodes > 0) & (positions + 1 < self._lengths[words])
            starts = starts[active]
            words = words[active]
            nodes = nodes[active]
        pieces_by_length[0][~in_word] = _PADDING
        return np.stack(pieces_by_length, axis=1)

    def _log_ratios(self, probabilities: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each chunk's log ratios of a forward sum to the previous one, indexed by position, word and model."""
        model_shape = probabilities.shape[:-1]
        piece_probs = np.concatenate(
            [probabilities.T, np.ones((1, *model_shape)), np.zeros((1, *model_shape))]
        )
        carry = np.zeros((0, len(self._lengths), *model_shape))
        for chunk in self._stretches:
            weights = piece_probs[self._pieces(chunk)]
            max_span = max(weights.shape[1], len(carry))
            alpha = np.zeros((len(chunk) + max_span - 1, *carry.shape[1:]))
            alpha[: len(carry)] = carry
            for start, weights_by_length in enumerate(weights):
                alpha[start : start + len(weights_by_length)] += weights_by_length
                alpha[start + 1 : start + max_span] /= alpha[start]
            carry = alpha[len(chunk) :]
            yield np.log(alpha[: len(chunk)])

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        return sum(
            log_ratios.sum(axis=0) for log_ratios in self._log_ratios(probabilities)
        ).T

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece by propagating each word's frequency backward from its end.

        Each piece is weighted by its share of the forward sum at its end position.
        """
        log_alpha = np.vstack(
            [np.zeros(len(frequencies)), *self._log_ratios(probabilities)]
        ).cumsum(axis=0)
        log_probs = np.append(np.log(probabilities), [0, -np.inf])
        node_counts = np.zeros_like(log_alpha)
        counts = np.zeros(len(log_probs))
        node_counts[-1] = frequencies
        for chunk in reversed(self._stretches):
            pieces = self._pieces(chunk)
            starts = np.array(chunk)[:, None]
            ends = np.minimum(
                starts + 1 + np.arange(pieces.shape[1]), len(log_alpha) - 1
            )
            arc_counts = np.exp(log_alpha[starts] + log_probs[pieces] - log_alpha[ends])
            for start, arc_ends, outgoing_counts in zip(
                reversed(chunk), ends[::-1], arc_counts[::-1], strict=True
            ):
                outgoing_counts *= node_counts.take(arc_ends, axis=0)
                node_counts[start] = outgoing_counts.sum(axis=0)
            np.add.at(counts, pieces.ravel(), arc_counts.ravel())
        return counts[: len(probabilities)]
