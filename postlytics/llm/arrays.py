"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd-valued constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_TILE_SIZE = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit each run of equal elements."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def chunk_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges of at most ``chunk_size`` elements, not counting each range's last row."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any of the half-open spans."""
    boundaries = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = run_starts(values)
    is_run_start[offsets[offsets < len(values)]] = True
    distinct_indices = np.flatnonzero(is_run_start)
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` elements. Cost grows with ``width``, so keep it small."""
    values = values.astype(np.uint64, copy=False)
    window_count = max(len(values) - width + 1, 0)
    hashes = np.full(window_count, width, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += values[shift : shift + window_count]
    return mix64(hashes)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial rolling hash of each window of ``width`` elements.

    Cost is independent of ``width``. Only the high bits are well mixed.
    """
    window_count = max(len(values) - width + 1, 0)
    max_tile_len = min(len(values), _TILE_SIZE + width)
    powers = np.cumprod(np.full(max_tile_len, GOLDEN_RATIO_64))
    inverses = (
        np.cumprod(
            np.full(max_tile_len, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
        )
        * _MIX_MULTIPLIERS[0]
    )
    hashes = np.empty(window_count, np.uint64)
    prefix_sums = np.zeros(max_tile_len + 1, np.uint64)
    for start in range(0, window_count, _TILE_SIZE):
        tile = values[start : start + _TILE_SIZE + width - 1].astype(np.uint64)
        tile_len = len(tile)
        windows = len(tile) - width + 1
        np.cumsum(tile * powers[:tile_len], out=prefix_sums[1 : tile_len + 1])
        hashes[start : start + windows] = (
            prefix_sums[width : tile_len + 1] - prefix_sums[:windows]
        ) * inverses[:windows]
    return hashes


def build_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    row_indices: np.ndarray, row_count: int, values: pa.Array
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
