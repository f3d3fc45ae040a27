"""Suffix arrays over the sequences of one shard.

Sequences are concatenated as positive symbols, each sequence followed by a 0 terminator. A suffix
ends at its sequence's terminator, so matches never cross sequence boundaries.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postlytics.llm.arrays import run_starts

_SYMBOLS_PER_STEP = 16


def add_terminators(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shift zero-based codes up by one and end each row with 0. Return symbols and new offsets."""
    symbols = np.insert(codes.astype(np.int32) + 1, offsets[1:], 0)
    return symbols, offsets + np.arange(len(offsets))


def suffix_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the suffix at each position, excluding the terminator."""
    ends = np.flatnonzero(symbols == 0)
    return np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each position. Equal suffixes share a rank.

    Prefix doubling starts from as many symbols as fit in one integer, and each step sorts only
    the suffixes that are still tied.
    """
    size = len(symbols)
    lengths = suffix_lengths(symbols)
    bits_per_symbol = int(symbols.max(initial=1)).bit_length()
    depth = 63 // bits_per_symbol
    padded = np.concatenate((symbols, np.zeros(depth, np.int64)))
    key = np.zeros(size, np.int64)
    for shift in range(depth):
        key <<= bits_per_symbol
        key |= padded[shift : shift + size]
    bits_past_end = np.maximum(depth - lengths, 0) * bits_per_symbol
    key = key >> bits_past_end << bits_past_end

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(key)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_run_start = run_starts(key[sort_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(
            ~(is_run_start & np.roll(is_run_start, -1)) & (lengths[suffixes] >= depth)
        )
        slots, suffixes = slots[tied], suffixes[tied]
        key = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return suffix_array, rank


def common_prefix_lengths(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    An LCP value is reducible if its suffix pair is the previous position's pair with their shared
    first symbol removed, making it one less than the previous value. Only irreducible pairs are
    compared directly, and repetitive text has few of them.
    """
    size = len(symbols)
    lengths = suffix_lengths(symbols)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    max_lcp = np.minimum(lengths, lengths[predecessors]) * (
        symbols == symbols[predecessors]
    )
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (max_lcp[:-1] > 0)
    irreducible = np.flatnonzero(~is_reducible)

    windows = sliding_window_view(
        np.pad(symbols, (0, _SYMBOLS_PER_STEP)), _SYMBOLS_PER_STEP
    )
    lcp = np.zeros(size, np.int64)
    active, depth = irreducible, 0
    while len(active):
        mismatches = windows[active + depth] != windows[predecessors[active] + depth]
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lcp[active] = depth + np.where(all_equal, _SYMBOLS_PER_STEP, first_mismatch)
        depth += _SYMBOLS_PER_STEP
        active = active[all_equal & (max_lcp[active] > depth)]
    match_ends = irreducible + np.minimum(lcp[irreducible], max_lcp[irreducible])
    return (np.repeat(match_ends, np.diff(irreducible, append=size)) - np.arange(size))[
        suffix_array
    ]
