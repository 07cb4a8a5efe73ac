"""Shingle sets, their MinHash signatures, and the two tests that a pair of near duplicates must pass."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    list_array,
    splitmix64,
    counts_to_offsets,
    group_indices,
    run_starts,
    window_hashes,
)
from tillhouse.llm.words import Words

# Each minimum is kept as 16 bits, so that a band is one 64-bit number.
_ROWS_PER_BAND = 4


@dataclass(frozen=True)
class MinHash:
    """Two texts are similar if their shingle sets share at least ``percent`` of their union.

    ``miss`` bounds the chance that a pair exactly at that limit shares no band, and likewise the chance that its
    signatures agree too little. Both fall steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(
                "shingle_words must be positive, percent between 0 and 100, and miss between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The fewest bands that keep to ``miss``."""
        return math.ceil(
            math.log(self.miss) / math.log1p(-((self.percent / 100) ** _ROWS_PER_BAND))
        )

    def least_agreement(self) -> int:
        """The number of equal minima that a similar pair fails to reach with a chance of at most ``miss``."""
        minima = self.bands * _ROWS_PER_BAND
        share = self.percent / 100
        chances = (
            math.exp(
                math.log(math.comb(minima, n))
                + n * math.log(share)
                + (minima - n) * math.log1p(-share)
            )
            for n in range(minima)
        )
        return sum(chance <= self.miss for chance in accumulate(chances))

    def is_similar(self, common, size, other_size):
        """Whether sets of these sizes with ``common`` shared shingles are similar; for arrays and columns alike."""
        return 100 * common >= self.percent * (size + other_size - common)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The sorted, distinct shingle hashes of each text, with A to Z in lower case.

        A text with too few words has its whole word sequence as its one shingle.
        """
        words = Words(pc.ascii_lower(texts))
        padding = (self.shingle_words - 1) * np.arange(len(texts) + 1)
        padded = np.zeros(len(words.starts) + padding[-1], np.uint64)
        padded[np.arange(len(words.starts)) + padding[group_indices(words.counts)]] = (
            words.hashes()
        )
        shingles = window_hashes(padded, self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        in_order = (
            np.sort(shingles[first : first + count])
            for first, count in zip(words.offsets + padding, counts)
        )
        return [hashes[run_starts(hashes)] for hashes in in_order]

    def sign(self, texts: pa.Array) -> dict:
        """``n_shingles`` and the ``signature`` of each text: one number per band, and none without a shingle."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.concatenate(sets) >> np.uint64(32)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying a 32-bit key and adding, modulo 2 ** 64, is a universal family in its upper bits.
        family = np.random.default_rng(self.seed).integers(
            0, 2**64, (self.bands * _ROWS_PER_BAND, 2), np.uint64
        )
        minima = np.empty((len(starts), len(family)), np.uint64)
        hashed = np.empty_like(keys)
        for number, (factor, addend) in enumerate(family):
            np.add(np.multiply(keys, factor, out=hashed), addend, out=hashed)
            minima[:, number] = np.minimum.reduceat(hashed, starts)
        bands = splitmix64(minima.ravel()).astype("<u2").view("<i8")
        return {
            "n_shingles": sizes,
            "signature": list_array(counts_to_offsets((sizes > 0) * self.bands), bands),
        }


def count_signature_matches(signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The number of equal minima of each signature with each of the others."""
    return np.count_nonzero(
        signatures.view("<u2")[:, None] == others.view("<u2"), axis=2
    )


def intersection_sizes(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each non-empty set with each of the others."""
    distinct, numbers = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    offsets = counts_to_offsets([len(shingles) for shingles in sets])
    theirs = numbers[offsets[-1] :]
    their_starts = counts_to_offsets([len(shingles) for shingles in others])[:-1]
    present = np.zeros(len(distinct), bool)
    common = np.empty((len(sets), len(others)), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets)):
        present[numbers[start:end]] = True
        common[row] = np.add.reduceat(present[theirs], their_starts, dtype=np.int64)
        present[numbers[start:end]] = False
    return common
