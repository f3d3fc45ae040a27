"""Shingle hashing and exact set intersection sizes."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from postlytics.llm.arrays import (
    factorize,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)


def exact_threshold(similarity: float) -> Fraction:
    """Convert a threshold to a fraction (0.85 to 17/20) to avoid rounding at the boundary."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def shingle_hashes(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-token shingle in each row, with new row offsets.

    Rows shorter than ``width`` are padded to a single shingle. Empty rows produce none.
    """
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(
        tokens, np.repeat(offsets[1:], pad_lengths), np.iinfo(tokens.dtype).max
    )
    counts = np.maximum(lengths + pad_lengths - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths + pad_lengths)[:-1], counts)
    return window_hashes(padded, width)[starts], lengths_to_offsets(counts)


class ShingleSets:
    """The distinct shingles of each text in a shard, encoded for one-to-many comparison."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        self.hashes = hashes
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self._members = np.split(factorize(hashes), offsets[1:-1])
        self._marked = np.zeros(len(hashes), bool)

    def overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        """Count the shingles ``row`` shares with each of ``others``, all non-empty rows."""
        self._marked[self._members[row]] = True
        is_shared = self._marked[
            np.concatenate([self._members[other] for other in others.tolist()])
        ]
        self._marked[self._members[row]] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )
