"""An R-tree over count vectors that gives an upper bound on set overlap.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. The
overlap of two sets is at most the sum of the element-wise minimum of their vectors. Applied to
the upper corners of two bounding boxes, this bound holds for any pair of sets they contain.
Box pairs that cannot reach the similarity threshold are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from postlytics.llm.arrays import offsets_to_row_indices

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 1 << 15
_BOUND_BATCH_SIZE = 1 << 10


def count_vectors(
    hashes: np.ndarray, offsets: np.ndarray, bucket_count: int
) -> np.ndarray:
    """Count each row's tokens per hash bucket."""
    row_count = len(offsets) - 1
    flat_indices = offsets_to_row_indices(offsets) * bucket_count + (
        hashes % np.uint64(bucket_count)
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=row_count * bucket_count).reshape(
        row_count, bucket_count
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


class _Level(NamedTuple):
    """Bounding boxes at one tree level: upper corners, minimum set sizes and block ranges."""

    upper: np.ndarray
    least_size: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray


class CountTree:
    """A bulk-loaded R-tree whose leaves are packed by block and then by set size."""

    def __init__(self, vectors: np.ndarray, block_ids: np.ndarray):
        sizes = vectors.sum(axis=1, dtype=np.int64)
        self._rows = np.lexsort((vectors[:, 0], sizes, block_ids))
        block_ids = block_ids[self._rows]
        self._levels = [
            _Level(vectors[self._rows], sizes[self._rows], block_ids, block_ids)
        ]
        while len((child_level := self._levels[-1]).upper) > 1:
            child_offsets = np.arange(0, len(child_level.upper), _FAN_OUT)
            reducers = (np.maximum, np.minimum, np.minimum, np.maximum)
            bounds = (
                reducer.reduceat(bound, child_offsets)
                for reducer, bound in zip(reducers, child_level)
            )
            self._levels.append(_Level(*bounds))

    def self_join(self, threshold: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs of similar rows within each block, in batches of bounded size."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            left, right = _prune_box_pairs(self._levels[height], left, right, threshold)
            if height == 0:
                yield self._rows[left[left != right]], self._rows[right[left != right]]
                continue
            left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
            left = (left[:, None] * _FAN_OUT + left_child).ravel()
            right = (right[:, None] * _FAN_OUT + right_child).ravel()
            valid_indices = np.flatnonzero(
                (left <= right) & (right < len(self._levels[height - 1].upper))
            )
            valid_indices = valid_indices[
                np.argsort(left[valid_indices], kind="stable")
            ]
            for start in reversed(range(0, len(valid_indices), _PAIR_BATCH_SIZE)):
                batch_indices = valid_indices[start : start + _PAIR_BATCH_SIZE]
                stack.append((height - 1, left[batch_indices], right[batch_indices]))


def _prune_box_pairs(
    level: _Level, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Keep box pairs (``left <= right``) that share a block and could meet the Jaccard threshold."""
    shares_block = level.last_block[left] >= level.first_block[right]
    left = left[shares_block]
    right = right[shares_block]
    max_overlap = np.empty(len(left), np.int64)
    for start in range(0, len(left), _BOUND_BATCH_SIZE):
        batch = slice(start, start + _BOUND_BATCH_SIZE)
        max_overlap[batch] = np.minimum(
            level.upper[left[batch]], level.upper[right[batch]]
        ).sum(axis=1)
    min_union = level.least_size[left] + level.least_size[right] - max_overlap
    is_candidate = (
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    return left[is_candidate], right[is_candidate]
