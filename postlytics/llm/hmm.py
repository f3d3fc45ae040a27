"""Exact hidden Markov model inference over batches of variable-length sequences.

Sequences are split into chunks that are processed in parallel. Each chunk is first reduced to
a transfer matrix of state probabilities; multiplying these gives the exact forward and backward
messages at every chunk boundary. One very long text thus vectorises as well as many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from postlytics.llm.arrays import lengths_to_offsets, concat_ranges

_CHUNK_LENGTH = 64
_RESCALE_INTERVAL = 8
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A hidden Markov model with discrete emissions.

    ``start`` is the state distribution before the sequence begins. Every symbol, including the
    first, is emitted after one ``transition``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, n_states: int, frequencies: np.ndarray, seed: int
    ) -> HiddenMarkovModel:
        """Initialise states in pairs that share a random perturbation of the symbol frequencies.

        Transitions favour staying within a pair, so it can learn a language or topic, and
        alternating between its two states, so they can learn word order.
        """
        rng = np.random.default_rng(seed)
        pair_ids = np.arange(n_states) // 2
        pair_noise, state_noise = rng.gamma(1.0, size=(2, n_states, len(frequencies)))
        transition = 0.1 * rng.gamma(0.5, size=(n_states, n_states)) + 0.01
        transition += (pair_ids[:, None] == pair_ids) - 0.6 * np.eye(n_states)
        emission = frequencies * pair_noise[pair_ids] * np.sqrt(state_noise)
        return cls(
            np.full(n_states, 1 / n_states),
            _normalize(transition),
            _normalize(emission),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the counts matrix: a row per state of start, transition and emission counts."""
        n_states, n_symbols = self.emission.shape
        return n_states, 1 + n_states + n_symbols

    def reestimated(self, counts: np.ndarray) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step, with additive smoothing to avoid zero probabilities."""
        start, transition, emission = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + len(counts)], axis=1
        )
        return HiddenMarkovModel(*map(_normalize, (start[:, 0], transition, emission)))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute log10 likelihoods of non-empty sequences with the scaled forward algorithm."""
        return _Lattice(self, symbols, offsets).forward()[1] / np.log(10)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step over non-empty sequences."""
        lattice = _Lattice(self, symbols, offsets)
        emission_probs = lattice.emitted
        alphas = [lattice.forward()[0]]
        for step in range(_CHUNK_LENGTH):
            alphas.append(
                _normalize(
                    self.transition.T @ alphas[-1] * emission_probs[:, step], axis=0
                )
            )

        beta = lattice.backward()
        posteriors = np.empty_like(emission_probs)
        transition_weights = np.zeros_like(self.transition)
        for step in reversed(range(_CHUNK_LENGTH)):
            posteriors[:, step] = _normalize(alphas[step + 1] * beta, axis=0)
            weighted_beta = emission_probs[:, step] * beta
            beta = self.transition @ weighted_beta
            scale = 1 / (alphas[step] * beta).sum(axis=0)
            transition_weights += (
                alphas[step] * (scale * lattice.real[step]) @ weighted_beta.T
            )
            beta *= scale

        start_counts = (alphas[0] * beta)[:, lattice.chunks[:-1]].sum(axis=1)
        pad_symbol = self.emission.shape[1]
        grid = lattice.grid.ravel()
        emission_counts = [
            np.bincount(grid, posterior.ravel(), pad_symbol)[:pad_symbol]
            for posterior in posteriors
        ]
        return np.column_stack(
            (start_counts, transition_weights * self.transition, emission_counts)
        )


class _Lattice:
    """A forward-backward lattice with one column per chunk.

    Padding has emission probability 1 in every state, so it does not affect the results.
    """

    def __init__(
        self, model: HiddenMarkovModel, symbols: np.ndarray, offsets: np.ndarray
    ):
        (n_states, pad_symbol), lengths = model.emission.shape, np.diff(offsets)
        self._start = model.start
        self.chunks = lengths_to_offsets(-(-lengths // _CHUNK_LENGTH))
        grid = np.full(self.chunks[-1] * _CHUNK_LENGTH, pad_symbol)
        grid[concat_ranges(self.chunks[:-1] * _CHUNK_LENGTH, lengths)] = symbols
        self.grid = grid.reshape(-1, _CHUNK_LENGTH).T.copy()
        self.real = self.grid != pad_symbol
        self.emitted = np.column_stack((model.emission, np.ones(n_states))).take(
            self.grid, axis=1
        )

        # transfer[j, i, c] is the scaled P(symbols of chunk c, exit state j | entry state i).
        transfer = np.repeat(np.eye(n_states)[:, :, None], self.chunks[-1], axis=2)
        self._log_scale = np.zeros(self.chunks[-1])
        for step in range(_CHUNK_LENGTH):
            transfer = (model.transition.T @ transfer.reshape(n_states, -1)).reshape(
                transfer.shape
            )
            transfer *= self.emitted[:, None, step]
            if (step + 1) % _RESCALE_INTERVAL == 0:
                scale = transfer.sum(axis=(0, 1))
                transfer /= scale
                self._log_scale += np.log(scale)
        self._across = transfer.transpose(2, 0, 1)

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward message entering each chunk and each sequence's log likelihood."""
        alpha = np.tile(self._start, (len(self.chunks) - 1, 1))
        entry_alpha = np.empty(self._across.shape[:2])
        log_likelihood = np.zeros(len(alpha))
        for step, rows in self._longer_than():
            chunk = self.chunks[rows] + step
            entry_alpha[chunk] = alpha[rows]
            exit_alpha = np.einsum("cji,ci->cj", self._across[chunk], alpha[rows])
            log_likelihood[rows] += (
                np.log(exit_alpha.sum(axis=1)) + self._log_scale[chunk]
            )
            alpha[rows] = _normalize(exit_alpha)
        return entry_alpha.T.copy(), log_likelihood

    def backward(self) -> np.ndarray:
        """Return the scaled backward message at the end of each chunk."""
        beta = np.ones(self._across.shape[:2])
        for step, rows in self._longer_than(first=1):
            chunk = self.chunks[rows + 1] - step
            beta[chunk - 1] = _normalize(
                np.einsum("cji,cj->ci", self._across[chunk], beta[chunk])
            )
        return beta.T.copy()

    def _longer_than(self, first: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        n_chunks = np.diff(self.chunks)
        return (
            (step, np.flatnonzero(n_chunks > step))
            for step in range(first, n_chunks.max())
        )


def _normalize(weights: np.ndarray, axis: int = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
