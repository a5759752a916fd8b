"""Shingling, MinHash signatures, LSH banding and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from faultcast.llm.batches import lengths_to_offsets, count_values
from faultcast.llm.words import Words, ngram_hashes, mix64

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"
PROFILE_SCHEMA = "signature binary, shingles binary"


def _compute_min_hashes(
    shingle_sets: list[np.ndarray], hash_offset: int, n_hashes: int
) -> np.ndarray:
    """Return one row of MinHash values per set, using ``n_hashes`` hash functions starting at ``hash_offset``."""
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets
    ]
    starts = lengths_to_offsets([len(shingles) for shingles in padded_sets])[:-1]
    # Shingles are already hashed, so an odd multiplier is enough to produce a new random permutation.
    values = np.concatenate(padded_sets).astype(np.uint32) | 1
    multipliers = (
        mix64(
            np.arange(hash_offset + 1, hash_offset + 1 + n_hashes, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    permuted = np.empty_like(values)
    min_hashes = np.empty((n_hashes, len(shingle_sets)), np.uint32)
    for multiplier, row in zip(multipliers, min_hashes, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return min_hashes.T


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH parameters: the near-duplicate threshold and the acceptable false negative rate.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. Text is split on ASCII whitespace, only A to Z are lowercased, and each shingle is stored
    as a 64-bit hash. There are enough bands of ``band_rows`` hashes that a pair exactly at the threshold shares
    no band with probability at most ``miss_probability``. Candidate pairs are then compared on up to
    ``n_batches`` batches of additional hashes, and pruned once the posterior probability that they meet the
    threshold falls below ``miss_probability`` (BayesLSH; Satuluri and Parthasarathy, 2012).
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    band_rows: int = 6
    batch_hashes: int = 32
    n_batches: int = 8

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"not a usable scheme: {self}")

    @property
    def n_bands(self) -> int:
        band_miss_probability = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_probability))
            if band_miss_probability
            else 1
        )

    def least_matches(self) -> np.ndarray:
        """Return the minimum cumulative hash matches a pair needs after each batch to remain a candidate.

        With a uniform prior on the similarity, the posterior after m matches in n hashes is Beta(m + 1, n - m + 1).
        Its mass above t equals the binomial probability of at most m successes in n + 1 trials of probability t.
        """
        t, min_matches = self.percent / 100, []
        for n in range(
            self.batch_hashes, self.batch_hashes * self.n_batches + 1, self.batch_hashes
        ):
            tail_masses = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(
                sum(mass < self.miss_probability for mass in tail_masses)
            )
        return np.array(min_matches)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingles: one if the text is too short, none if it has no words."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = ngram_hashes(word_hashes, shingle_size)
        return [
            (
                count_values(shingles[start : end - shingle_size + 1])[0]
                if end - start >= shingle_size
                else ngram_hashes(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and one LSH bucket per band."""
        sets = self.shingle_sets(texts)
        bands = _compute_min_hashes(sets, 0, self.n_bands * self.band_rows).reshape(
            len(sets), self.n_bands, -1
        )
        buckets = mix64(np.arange(self.n_bands, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + bands[:, :, row])
        columns = {
            "n_shingles": pa.array([len(shingles) for shingles in sets]),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            "buckets": pa.array(list(buckets.astype(np.int64, order="C"))),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return each candidate's signature (16 bits of each hash not used for banding) and full shingle set.

        Truncating hashes can only add matches, so it never causes a false negative.
        """
        sets = self.shingle_sets(texts)
        signatures = _compute_min_hashes(
            sets, self.n_bands * self.band_rows, self.batch_hashes * self.n_batches
        )
        fields = (signatures >> 1).astype(np.uint16), sets
        columns = [pa.array([values.tobytes() for values in field]) for field in fields]
        return pa.StructArray.from_arrays(columns, ["signature", "shingles"])
