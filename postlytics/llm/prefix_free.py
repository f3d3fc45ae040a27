"""Suffix array construction for highly repetitive text using prefix-free parsing.

The text is split at trigger strings: short byte windows selected by a rolling hash. Consecutive
phrases overlap by the trigger, so no phrase suffix longer than a trigger is a proper prefix of
another. Two text suffixes are therefore ordered by their first phrase suffixes, with ties broken
by the following phrases. Only the distinct phrases and the short parse need suffix arrays.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from postlytics.llm.arrays import rolling_hashes
from postlytics.llm.suffixes import sort_suffixes, suffix_lengths, add_terminators
from postlytics.llm.texts import Texts


class PrefixFreeParse(NamedTuple):
    """Phrase ``i`` starts at ``starts[i]`` and is entry ``phrases[i]`` of the dictionary."""

    dictionary: Texts
    phrases: np.ndarray
    starts: np.ndarray


def parse(
    symbols: np.ndarray, offsets: np.ndarray, trigger_bytes: int, spacing: int
) -> PrefixFreeParse:
    """Split terminated byte sequences into phrases of about ``spacing`` bytes."""
    lengths = suffix_lengths(symbols)
    hashes = rolling_hashes(np.pad(symbols, (0, trigger_bytes - 1)), trigger_bytes)
    is_phrase_start = (hashes <= np.iinfo(np.uint64).max // spacing) & (
        lengths >= trigger_bytes
    )
    is_phrase_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_phrase_start)
    next_trigger_ends = np.append(starts[1:], len(symbols)) + trigger_bytes
    ends = np.minimum(next_trigger_ends, starts + lengths[starts])
    texts = Texts((symbols - 1).astype(np.uint8), offsets)
    encoded = texts.excerpts(starts, ends).dictionary_encode()
    return PrefixFreeParse(
        Texts.of(encoded.dictionary), encoded.indices.to_numpy(), starts
    )


def suffix_array(
    symbols: np.ndarray, offsets: np.ndarray, trigger_bytes: int = 6, spacing: int = 32
) -> np.ndarray:
    """Return the suffix array of terminated byte sequences, breaking ties by text position."""
    dictionary, phrases, starts = parse(symbols, offsets, trigger_bytes, spacing)
    dict_symbols, dict_offsets = add_terminators(dictionary.data, dictionary.offsets)
    _, dict_ranks = sort_suffixes(dict_symbols)

    phrase_ranks = dict_ranks[dict_offsets[phrases]]
    parse_symbols, _ = add_terminators(phrase_ranks, np.searchsorted(starts, offsets))
    _, parse_ranks = sort_suffixes(parse_symbols)
    next_suffix_ranks = parse_ranks[np.flatnonzero(parse_symbols) + 1]
    tiebreakers = np.empty(len(phrases), np.int64)
    tiebreakers[np.argsort(next_suffix_ranks, kind="stable")] = np.arange(len(phrases))

    strides = np.diff(starts, append=len(symbols))
    dict_positions = np.repeat(dict_offsets[phrases] - starts, strides) + np.arange(
        len(symbols)
    )
    return np.argsort(
        dict_ranks[dict_positions] * len(phrases) + np.repeat(tiebreakers, strides)
    )
