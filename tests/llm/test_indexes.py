"""Test task-local data structures against naive implementations on random inputs."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from postlytics.llm import prefix_free
from postlytics.llm.arrays import lengths_to_offsets, rolling_hashes
from postlytics.llm.count_tree import CountTree
from postlytics.llm.fm_index import FMIndex, WaveletTree
from postlytics.llm.hmm import HiddenMarkovModel
from postlytics.llm.suffixes import (
    common_prefix_lengths,
    sort_suffixes,
    add_terminators,
)
from postlytics.llm.texts import Texts
from tests.llm import brute_force

SEEDS = range(12)


def make_repetitive_texts(seed: int) -> list[bytes]:
    rng = random.Random(seed)
    source = bytes(rng.choices(rng.choice([b"a", b"ab", b"\x00\xffabcdef"]), k=120))
    spans = [sorted(rng.choices(range(120), k=2)) for _ in range(16)]
    substrings = [source[start:end] for start, end in spans]
    return [
        b"",
        source,
        source,
        *(left + right for left, right in pairwise(substrings)),
    ]


def to_terminated_buffer(rows: list[bytes]):
    texts = Texts.of(pa.array(rows))
    return add_terminators(texts.data, texts.offsets)


def all_suffixes(rows: list[bytes]) -> list[bytes]:
    return [row[start:] for row in rows for start in range(len(row) + 1)]


@pytest.mark.parametrize("seed", SEEDS)
def test_tokenization_and_word_hashes(seed):
    rng = random.Random(seed)
    rows = [
        "".join(rng.choices("aaaaaaaaé\x00 \n", k=rng.randrange(40))) for _ in range(30)
    ]
    words = Texts.of(pa.array(["skipped", None, *rows])[1:]).words()
    expected = [brute_force.words(row) for row in [None, *rows]]
    decoded = [word.decode() for word in words.to_arrow().to_pylist()]
    assert [decoded[start:end] for start, end in pairwise(words.offsets)] == expected
    assert (
        len(set(zip(decoded, words.symbols())))
        == len(set(decoded))
        == len(set(words.symbols()))
    )


def test_rolling_hashes_depend_only_on_content():
    items = np.tile(np.random.default_rng(0).integers(0, 256, 997), 50)
    hashes = rolling_hashes(items, 150)
    assert np.array_equal(hashes[997:], hashes[:-997])
    assert len(set(hashes)) == 997


@pytest.mark.parametrize("seed", SEEDS)
def test_suffix_array_ranks_and_common_prefixes(seed):
    rows = make_repetitive_texts(seed)
    symbols = to_terminated_buffer(rows)[0]
    suffixes = all_suffixes(rows)
    suffix_array, rank = sort_suffixes(symbols)
    sorted_suffixes = [suffixes[position] for position in suffix_array]
    assert sorted_suffixes == sorted(suffixes)
    assert [sorted_suffixes.index(suffix) for suffix in suffixes] == rank.tolist()
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(sorted_suffixes)]
    assert common_prefix_lengths(symbols, suffix_array).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("trigger_bytes, spacing", [(1, 1), (2, 3), (3, 5), (6, 32)])
def test_prefix_free_suffix_array_matches_stable_sort(seed, trigger_bytes, spacing):
    rows = make_repetitive_texts(seed)
    suffixes = all_suffixes(rows)
    suffix_array = prefix_free.suffix_array(
        *to_terminated_buffer(rows), trigger_bytes, spacing
    )
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )


def test_duplicates_do_not_grow_phrase_dictionary():
    text = random.Random(0).randbytes(5000)
    single_parse, repeated_parse = (
        prefix_free.parse(*to_terminated_buffer([text] * n_copies), 6, 32)
        for n_copies in (1, 20)
    )
    assert len(single_parse.dictionary) > 100
    assert np.array_equal(repeated_parse.dictionary.data, single_parse.dictionary.data)


def test_wavelet_tree_ranks():
    symbols = np.random.default_rng(0).integers(0, 37, 256)
    query_symbols, positions = np.array(list(product(set(symbols), range(257)))).T
    expected = [
        (symbols[:end] == symbol).sum() for symbol, end in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols).rank(query_symbols, positions).tolist() == expected


@pytest.mark.parametrize("seed", SEEDS)
def test_matching_statistics_against_earlier_documents(seed):
    rows = make_repetitive_texts(seed)
    ids = np.random.default_rng(seed).integers(-3, 8, len(rows))
    symbols, offsets = to_terminated_buffer(rows)
    expected = []
    for row, doc_id in zip(rows, ids):
        earlier_text = b"|".join(
            other_row for other_row, other_id in zip(rows, ids) if other_id < doc_id
        )
        for start in range(len(row)):
            ends = range(start + 1, len(row) + 1)
            expected.append(sum(row[start:end] in earlier_text for end in ends))
    query_batch = symbols[symbols > 0], lengths_to_offsets([len(row) for row in rows])
    assert (
        FMIndex(symbols, offsets, ids).matching_statistics(*query_batch, ids).tolist()
        == expected
    )


@pytest.mark.parametrize("size", [1, 2, 17, 400])
def test_count_tree_self_join_matches_brute_force(size):
    rng = np.random.default_rng(size)
    points = rng.integers(1, 5, (size, 6))
    block_ids = rng.integers(0, 2, size)
    expected = [
        (a, b)
        for a, b in combinations(range(size), 2)
        if block_ids[a] == block_ids[b]
        and 5 * np.minimum(points[a], points[b]).sum()
        >= 4 * np.maximum(points[a], points[b]).sum()
    ]
    batches = CountTree(points, block_ids).self_join(Fraction(4, 5))
    assert (
        sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )


def test_chunked_inference_matches_naive_forward_backward():
    rng = np.random.default_rng(0)
    start_probs = rng.dirichlet([1] * 3)
    transition = rng.dirichlet([1] * 3, 3)
    model = HiddenMarkovModel(start_probs, transition, rng.dirichlet([1] * 5, 3))
    sequences = [rng.integers(0, 5, length) for length in (1, 63, 64, 65, 300)]
    likelihoods = []
    counts = np.zeros(model.counts_shape)
    for sequence in sequences:
        steps = [transition * model.emission[:, symbol] for symbol in sequence]
        alphas, betas = [start_probs], [np.ones(3)]
        for forward, backward in zip(steps, reversed(steps)):
            alphas.append(alphas[-1] @ forward)
            betas.insert(0, backward @ betas[0])
        likelihoods.append(alphas[-1].sum())
        counts[:, 0] += start_probs * betas[0] / likelihoods[-1]
        for symbol, alpha, step, beta in zip(sequence, alphas, steps, betas[1:]):
            transition_posteriors = alpha[:, None] * step * beta / likelihoods[-1]
            counts[:, 1:4] += transition_posteriors
            counts[:, 4 + symbol] += transition_posteriors.sum(axis=0)
    batch = np.concatenate(sequences), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )
    assert model.log10_likelihoods(*batch) == pytest.approx(
        np.log10(likelihoods), 1e-12
    )
    assert model.expected_counts(*batch) == pytest.approx(counts, 1e-9)


def test_forward_recursion_does_not_underflow():
    model = HiddenMarkovModel(
        np.full(2, 0.5), np.full((2, 2), 0.5), np.full((2, 1000), 0.001)
    )
    score = model.log10_likelihoods(np.zeros(200_000, int), np.array([0, 200_000]))
    assert score == pytest.approx([-600_000])
