"""Exact prefix filtering for texts that are similar but not near duplicates, such as pages sharing a template.

The shingles of a neighbourhood share one ordering: those absent from its anchor come first, then those present
in it. The overlap of two sets is bounded by the shorter suffix starting at their first common shingle. So the
first shingle that a set shares with a near duplicate must be in its *prefix*, and the later that shingle
occurs, the smaller the matching set must be (Xiao et al., 2008). Template shingles are in the anchor and sort
last, so texts that have nothing else in common never become a candidate pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from faultcast.llm.batches import lengths_to_segment_ids
from faultcast.llm.verification import iter_cells

PREFIX_SHINGLE_SCHEMA = "anchor long, doc_id long, joined boolean, n_shingles long, shingle long, largest_partner long"


def select_prefix_shingles(
    shingles: np.ndarray, anchor_set: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted set's prefix shingles for ``percent`` similarity, and the maximum matching set size for each."""
    size = len(shingles)
    in_anchor = (
        anchor_set.take(np.searchsorted(anchor_set, shingles), mode="clip") == shingles
    )
    suffix_lengths = np.arange(size, (percent * size - 1) // 100, -1)
    ordered = np.concatenate([shingles[~in_anchor], shingles[in_anchor]])
    return (
        ordered[: len(suffix_lengths)],
        (100 + percent) * suffix_lengths // percent - size,
    )


def telling_rows(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per prefix shingle of each cell's documents. Skip the anchor, already compared with all of them."""
    for anchor, cell in iter_cells(batches):
        candidates = [row for row in cell if row["doc_id"] != anchor]
        if not candidates:
            continue
        anchor_set = b"".join(
            row["shingles"] for row in cell if row["doc_id"] == anchor
        )
        anchor_set = np.sort(np.frombuffer(anchor_set, np.uint64))
        shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in candidates]
        prefixes, max_sizes = zip(
            *(select_prefix_shingles(s, anchor_set, percent) for s in shingle_sets),
            strict=True
        )
        doc_indices = lengths_to_segment_ids([len(prefix) for prefix in prefixes])
        yield pa.record_batch(
            {
                "anchor": np.full(len(doc_indices), anchor),
                "doc_id": np.take([row["doc_id"] for row in candidates], doc_indices),
                "joined": np.take([row["joined"] for row in candidates], doc_indices),
                "n_shingles": np.take([len(s) for s in shingle_sets], doc_indices),
                "shingle": np.concatenate(prefixes).view(np.int64),
                "largest_partner": np.concatenate(max_sizes),
            }
        )
