"""An FM-index over the word sequences of one shard, with matching statistics.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and
Ohlebusch, Gog and Kuegel, "Computing matching statistics and maximal exact matches on
compressed full-text indexes" (2010).
"""

from __future__ import annotations

import numpy as np

from postlytics.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_starts
from postlytics.llm.suffixes import common_prefix_lengths, sort_suffixes

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A wavelet tree with one packed bit vector per level and a rank sample every 64 bits."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max(initial=1)).bit_length())):
            bit_vector = (symbols >> bit & 1).astype(bool)
            padded = np.pad(bit_vector, (0, 64 - len(bit_vector) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            rank_samples = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append(
                (bit, words, rank_samples, len(bit_vector) - rank_samples[-1])
            )
            symbols = symbols[np.argsort(bit_vector, kind="stable")]
        leaf_starts = np.flatnonzero(run_starts(symbols))
        self._leaf_starts = np.zeros(symbols.max(initial=0) + 1, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the tree."""
        for bit, words, rank_samples, n_zeros in self._levels:
            word_idx = positions >> 6
            n_ones = rank_samples[word_idx] + np.bitwise_count(
                words[word_idx] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(
                symbols >> bit & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_starts[symbols]


class RangeMinSparseTable:
    """A sparse table of minima over power-of-two ranges, truncated at the end of the array."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.min_scalar_type(values.max()))
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            prev_minima = self._table[level - 1]
            half = 1 << level - 1
            self._table[level, :-half] = np.minimum(
                prev_minima[:-half], prev_minima[half:]
            )
            self._table[level, -half:] = prev_minima[-half:]

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range ``[low, high)``."""
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._table[level, low], self._table[level, high - (1 << level)]
        )

    def nearest_below(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return the nearest indices ``<= low`` and ``>= high`` with values below ``bound``.

        Such a value must exist on both sides.
        """
        for level in reversed(range(len(self._table))):
            minima, step = self._table[level], 1 << level
            low = low - step * (minima[np.maximum(low - step + 1, 0)] >= bound)
            high = high + step * (minima[high] >= bound)
        return np.array([low, high])


class FMIndex:
    """An index of terminated sequences, each tagged with the id of a document containing it.

    Neither the text nor its suffix array is stored: searches run on the wavelet tree of the
    Burrows-Wheeler transform.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        suffix_array, _ = sort_suffixes(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._first_row = lengths_to_offsets(np.bincount(symbols))
        self._doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self._earliest = RangeMinSparseTable(
            doc_ranks[offsets_to_row_indices(offsets)[suffix_array]]
        )
        self._shared = np.append(
            common_prefix_lengths(symbols, suffix_array), 0
        ).astype(np.int32)
        self._shared_minima = RangeMinSparseTable(self._shared)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query sequence position.

        Only matches in documents with a smaller id than the query's are considered. Queries
        must contain only indexed symbols and no terminators. Backward search runs on all of
        them at once: a match that cannot be extended left is trimmed on the right until it can.
        """
        statistics = np.zeros(len(symbols), np.int64)
        doc_ranks = np.searchsorted(self._doc_ids, doc_ids)
        start, position = offsets[:-1], offsets[1:] - 1
        length = np.zeros(len(start), np.int64)
        intervals = self._all_rows(len(start))
        while (active := position >= start).any():
            start = start[active]
            position = position[active]
            length = length[active]
            doc_ranks = doc_ranks[active]
            intervals = intervals[:, active]
            symbol = symbols[position]
            extended = self._first_row[symbol] + self._transform.rank(symbol, intervals)
            can_extend = extended[0] < extended[1]
            can_extend[can_extend] = (
                self._earliest.least(*extended[:, can_extend]) < doc_ranks[can_extend]
            )
            needs_trim = ~can_extend & (length > 0)
            intervals = np.where(can_extend, extended, intervals)
            length = length + can_extend
            statistics[position[can_extend]] = length[can_extend]
            intervals[:, needs_trim], length[needs_trim] = self._parent(
                *intervals[:, needs_trim]
            )
            position = position - ~needs_trim
        return statistics

    def _all_rows(self, n_queries: int) -> np.ndarray:
        return np.tile([[0], [self._size]], n_queries)

    def _parent(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and its prefix length.

        The parent represents the longest prefix that occurs more often than the match itself.
        """
        length = np.maximum(self._shared[low], self._shared[high])
        intervals = self._all_rows(len(low))
        non_root = length > 0
        intervals[:, non_root] = self._shared_minima.nearest_below(
            low[non_root], high[non_root], length[non_root]
        )
        return intervals, length
