"""Resample a corpus to a target domain mixture using soft domain assignments.

A classifier predicts a posterior over the domains for each document, and the document's tokens
are attributed to the domains in that proportion. Each document is then assigned a sampling rate
(its expected number of copies) so that the expected token count per domain matches the target.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from postlytics.llm.arrays import (
    build_list_array,
    offsets_to_row_indices,
    build_struct_array,
)
from postlytics.llm.batches import sum_over_texts, make_text_udf
from postlytics.llm.documents import with_derived_columns
from postlytics.llm.texts import Texts
from postlytics.llm.workspace import Workspace

POOLED_DOMAIN = "(other)"
_WORD_BUCKETS = 1 << 16


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words, with uniform priors.

    Words are far from independent, so the log-likelihood of an n-word text is divided by sqrt(n).
    This lets a mixed-domain document keep probability mass in each of its domains.
    """

    domains: tuple[str, ...]
    word_counts: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, domain_col: str, max_domains: int = 64
    ) -> DomainClassifier:
        """Count words per domain over the rows of ``labelled_df`` with a non-null ``domain_col``.

        ``max_domains`` limits the model size (0.5 MB per domain). If it is exceeded, the domains
        with the fewest rows are merged into ``POOLED_DOMAIN``; on ties, later names are merged.
        """
        if max_domains < 1:
            raise ValueError("max_domains must be positive")
        train_df = labelled_df.select(
            "text", col(domain_col).cast("string").alias("domain")
        ).dropna()
        domain_counts = (
            train_df.groupBy("domain").count().orderBy(desc("count"), "domain")
        )
        top_domains = [row.domain for row in domain_counts.take(max_domains + 1)]
        if len(top_domains) > max_domains:
            top_domains[max_domains - 1 :] = [POOLED_DOMAIN]
            retained_domain = when(col("domain").isin(top_domains), col("domain"))
            train_df = train_df.withColumn(
                "domain", retained_domain.otherwise(POOLED_DOMAIN)
            )
        domains = tuple(sorted(set(top_domains)))

        def add_word_counts(
            total: np.ndarray, batch: pa.RecordBatch, texts: Texts
        ) -> None:
            buckets, offsets = _word_buckets(texts)
            labels = np.array(
                [domains.index(name) for name in batch["domain"].to_pylist()]
            )
            np.add.at(
                total.ravel(),
                labels[offsets_to_row_indices(offsets)] * _WORD_BUCKETS + buckets,
                1.0,
            )

        return cls(
            domains,
            sum_over_texts(train_df, add_word_counts, (len(domains), _WORD_BUCKETS)),
        )

    def flattened_shares(self, exponent: float) -> dict[str, float]:
        """Weight domains by labelled token count raised to ``exponent``; below 1 boosts small ones."""
        return dict(
            zip(self.domains, ((self.word_counts.sum(axis=1) + 1) ** exponent).tolist())
        )

    def memberships(self, texts: Texts) -> np.ndarray:
        """Return one row per text: its token count followed by its domain posterior."""
        buckets, offsets = _word_buckets(texts)
        row_indices = offsets_to_row_indices(offsets)
        token_counts = np.diff(offsets)
        log_likelihoods = np.empty((len(texts), len(self.domains)))
        for domain_index, counts in enumerate(self.word_counts + 0.1):
            log_probs = np.log(counts / counts.sum())
            log_likelihoods[:, domain_index] = np.bincount(
                row_indices, log_probs[buckets], len(texts)
            )
        log_likelihoods -= log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
        scores = np.exp(log_likelihoods / np.sqrt(np.maximum(token_counts, 1))[:, None])
        return np.column_stack(
            (token_counts, scores / scores.sum(axis=1, keepdims=True))
        )


@dataclass(frozen=True)
class SamplingRates:
    """Per-document sampling rates, stored as the gradient descent steps that produce them.

    A document's gradient is the dot product of its posterior and the relative domain residuals.
    Tasks replay the steps from these small vectors, so no pass has to store or shuffle
    per-document rates.
    """

    initial: float
    ceiling: float
    surpluses: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> np.ndarray:
        """Return the current rates and the Nesterov lookahead rates for the next gradient."""
        rates = lookahead = np.full(len(posteriors), min(self.initial, self.ceiling))
        for step, residual in enumerate(self.surpluses):
            projected = np.clip(lookahead - posteriors @ residual, 0, self.ceiling)
            rates, lookahead = projected, projected + step / (step + 3) * (
                projected - rates
            )
        return np.array([rates, lookahead])


def mix_domains(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = 8.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, ``posterior`` (a map keyed by domain), ``rate`` and ``copies``.

    The token budget, ``epochs`` times the corpus token count, is split across domains in
    proportion to ``weights``; omitted domains have a target of zero. Projected gradient descent
    minimises the squared errors, each relative to its domain's size, over rates from 0 to
    ``max_rate``, using one distributed sum per step. It stops when the error (or its change, if
    the targets are infeasible) is below ``tolerance`` as a fraction of the token budget.

    ``copies`` is the rate, stochastically rounded using a hash of the seed, ID and text. A text
    with no words has a uniform posterior and does not affect the totals. If the classifier has
    no domains, every rate is ``epochs``.
    """
    target_shares = _target_shares(classifier.domains, weights)
    membership_udf = make_text_udf(
        lambda texts: _pack_rows(classifier.memberships(texts)), "binary"
    )
    with Workspace(docs.sparkSession, "mixing") as workspace:
        memberships_df = workspace.table(
            docs.select(membership_udf("text").alias("text"))
        )
        rates = _fit_rates(
            memberships_df,
            target_shares,
            SamplingRates(epochs, max_rate),
            tolerance,
            max_steps,
        )

    def compute_sampling_stats(texts: Texts) -> pa.Array:
        memberships = classifier.memberships(texts)
        token_counts = memberships[:, 0]
        posteriors = memberships[:, 1:]
        row_indices = np.repeat(np.arange(len(texts)), len(target_shares))
        posterior = build_list_array(
            row_indices, len(texts), pa.array(posteriors.ravel())
        )
        return build_struct_array(
            n_tokens=token_counts, posterior=posterior, rate=rates.replay(posteriors)[0]
        )

    def build_output_columns(stats: Column) -> dict[str, Column]:
        domains = lit(list(classifier.domains)).cast("array<string>")
        uniform_draw = (
            shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 24) / 2**40
        )
        return {
            "n_tokens": stats["n_tokens"],
            "posterior": map_from_arrays(domains, stats["posterior"]),
            "rate": stats["rate"],
            "copies": floor(stats["rate"] + uniform_draw).cast("int"),
        }

    stats_udf = make_text_udf(
        compute_sampling_stats,
        "struct<n_tokens:long,posterior:array<double>,rate:double>",
    )
    return with_derived_columns(docs, stats_udf("text"), build_output_columns)


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each ``mix_domains`` output row ``copies`` times, adding a 1-based ``copy`` index."""
    return df.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _target_shares(
    domains: tuple[str, ...], weights: Mapping[str, float]
) -> np.ndarray:
    if unknown := sorted(set(weights) - set(domains)):
        raise ValueError(f"No labelled text belongs to {unknown}")
    shares = np.array([weights.get(domain, 0) for domain in domains], float)
    if domains and not (shares.min() >= 0 and 0 < shares.sum() < np.inf):
        raise ValueError("Weights must be finite, not negative and not all zero")
    return shares / shares.sum()


def _fit_rates(
    memberships_df: DataFrame,
    target_shares: np.ndarray,
    rates: SamplingRates,
    tolerance: float,
    max_steps: int,
) -> SamplingRates:
    prev_expected = np.inf
    for _ in range(max_steps):
        accumulate_fn = partial(_add_token_totals, rates)
        baseline, expected, lookahead = sum_over_texts(
            memberships_df, accumulate_fn, (3, len(target_shares))
        )
        targets = target_shares * baseline.sum() * rates.initial
        error = np.abs(expected - targets).sum()
        change = np.abs(expected - prev_expected).sum()
        if min(error, change * 10) <= tolerance * targets.sum():
            break
        # Scaling by domain size bounds the curvature by 1, so a step size of 1 is safe.
        residual = (lookahead - targets) / np.maximum(baseline, 1)
        rates = replace(rates, surpluses=(*rates.surpluses, residual))
        prev_expected = expected
    return rates


def _add_token_totals(
    rates: SamplingRates, total: np.ndarray, _: pa.RecordBatch, packed: Texts
) -> None:
    memberships = packed.data.view(np.float64).reshape(len(packed), -1)
    token_counts = memberships[:, 0]
    posteriors = memberships[:, 1:]
    total += (
        np.vstack((token_counts, token_counts * rates.replay(posteriors))) @ posteriors
    )


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lowered().words()
    return (words.symbols() % np.uint64(_WORD_BUCKETS)).astype(np.int64), words.offsets
