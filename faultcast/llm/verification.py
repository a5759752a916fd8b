"""Verify and link near duplicates within a *cell*: a bounded group of candidates compared by a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from faultcast.llm.batches import lengths_to_offsets, concat_ranges
from faultcast.llm.minhash import MinHashScheme

CELL_KEY = ("anchor", "seeker_block", "target_block")
ROOT_SCHEMA = "anchor long, doc_id long, root long, joined boolean"

_ROWS_PER_BATCH = 512


def iter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Yield the anchor and rows of each cell. The input must be sorted by ``CELL_KEY``."""
    slices = (
        batch.slice(i, _ROWS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    )
    for (anchor, *_), rows in groupby(
        (row for part in slices for row in part.to_pylist()), itemgetter(*CELL_KEY)
    ):
        yield anchor, list(rows)


class _EncodedSets:
    """Non-empty sets of 64-bit values, dictionary-encoded so intersections can be counted with a membership mask."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(values) for values in sets])
        self._starts = lengths_to_offsets(self.sizes)
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self._values = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), np.int32)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_values = self._values[self._starts[probe] : self._starts[probe + 1]]
        sizes = self.sizes[candidates]
        self._marks[probe_values] = 1
        hits = self._marks.take(
            self._values.take(concat_ranges(self._starts[candidates], sizes))
        )
        self._marks[probe_values] = 0
        return np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1])


@dataclass(frozen=True)
class CellLinker:
    """Computes each document's ``root``, the smallest id in its connected component, one cell at a time.

    A cell lists its probe rows (``is_seeker``) first, and each is compared with the targets that follow it.
    A pair is checked only if it shares an LSH bucket and is not connected yet, so a group of near duplicates
    costs about one comparison per document. ``joined`` flags documents connected to the cell's first row.
    """

    scheme: MinHashScheme
    least_matches: np.ndarray

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compare signatures batch by batch, pruning candidates whose posterior falls below the threshold."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(signatures, self.least_matches, strict=True):
            if not len(candidates):
                break
            matches = matches + (batch[candidates] == batch[probe]).sum(axis=1)
            meets_threshold = matches >= min_matches
            candidates = candidates[meets_threshold]
            matches = matches[meets_threshold]
        return candidates

    def roots(self, cell: list[dict]) -> np.ndarray:
        roots = np.array([row["root"] for row in cell])
        is_target = np.array([row["is_target"] for row in cell])
        buckets = _EncodedSets([np.array(row["buckets"]) for row in cell])
        shingles = _EncodedSets(
            [np.frombuffer(row["shingles"], np.uint64) for row in cell]
        )
        signatures = np.frombuffer(
            b"".join(row["signature"] for row in cell), np.uint16
        )
        signatures = signatures.reshape(len(cell), self.scheme.n_batches, -1).swapaxes(
            0, 1
        )
        for probe in range(sum(row["is_seeker"] for row in cell)):
            is_target[probe] = False
            unlinked = np.flatnonzero(is_target & (roots != roots[probe]))
            if not len(unlinked):
                continue
            candidates = self.survivors(
                signatures, probe, unlinked[buckets.overlaps(probe, unlinked) > 0]
            )
            if not len(candidates):
                continue
            intersection = shingles.overlaps(probe, candidates)
            union = shingles.sizes[probe] + shingles.sizes[candidates] - intersection
            matched_roots = roots[
                [probe, *candidates[100 * intersection >= self.scheme.percent * union]]
            ]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
        return roots

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for anchor, cell in iter_cells(batches):
            roots = self.roots(cell).tolist()
            buffer += [
                {
                    "anchor": anchor,
                    "doc_id": row["doc_id"],
                    "root": root,
                    "joined": root == roots[0],
                }
                for row, root in zip(cell, roots, strict=True)
                if row["is_seeker"] or root != row["root"]
            ]
            if len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)
