"""Test every named query against brute-force results on sample, edge-case and empty tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from postlytics.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import collect_multiset, read_rows


def texts(corpus_dir: str) -> list[tuple]:
    return read_rows(corpus_dir, "documents", "doc_id", "text")


def with_digest(rows: list[tuple]) -> Counter:
    return Counter((*row[:-1], brute_force.sha256(row[-1])) for row in rows)


def test_fuzzy_line_dedup(spark, corpus):
    actual = collect_multiset(queries.fuzzy_line_dedup(spark, corpus))
    expected = Counter(brute_force.line_dedup(texts(corpus)))
    # A hash breaks ties for lines shared by documents with null IDs, so those rows may differ.
    assert all(row[0] is None for row in (actual - expected) + (expected - actual))
    line_counts = Counter(
        line for row in actual for line in (row[3] or "").split("\n") if line.strip()
    )
    assert set(line_counts.values()) <= {1}


def test_language_model_scores(spark, corpus):
    actual = sorted(
        queries.language_model_scores(spark, corpus).collect(), key=lambda r: str(r[:5])
    )
    expected = sorted(
        brute_force.unigram_scores(texts(corpus)), key=lambda row: str(row[:5])
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], 1e-10
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_repeated_byte_removal(spark, corpus):
    expected = with_digest(brute_force.repeated_bytes(texts(corpus)))
    assert collect_multiset(queries.repeated_byte_removal(spark, corpus)) == expected


def test_repeated_passage_removal(spark, corpus):
    expected = with_digest(brute_force.repeated_passages(texts(corpus)))
    assert collect_multiset(queries.repeated_passage_removal(spark, corpus)) == expected


def test_domain_mixing(spark, corpus):
    rows = queries.domain_mixing(spark, corpus).collect()
    token_counts = Counter(
        (doc_id, len(brute_force.words(text))) for doc_id, text in texts(corpus)
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == token_counts
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    expected_tokens = sum(row.rate * row.n_tokens for row in rows)
    assert expected_tokens == pytest.approx(sum(row.n_tokens for row in rows), 1e-3)


def test_toxicity_scores(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in texts(corpus)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_jaccard_components(spark, corpus):
    expected = Counter(brute_force.jaccard_components(texts(corpus)))
    assert collect_multiset(queries.jaccard_components(spark, corpus)) == expected


def test_benchmark_contamination(spark, corpus):
    benchmark = read_rows(corpus, "benchmark", "item_id", "text")
    expected = Counter(brute_force.contamination(texts(corpus), benchmark))
    assert (
        collect_multiset(
            queries.benchmark_contamination(spark, corpus).drop("longest_match")
        )
        == expected
    )


def test_personal_data(spark, corpus):
    expected = Counter()
    for doc_id, text in texts(corpus):
        spans = brute_force.standard_spans(text)
        pii_counts = Counter(kind for kind, _, _ in spans)
        spans_digest = brute_force.sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        expected[
            doc_id,
            pii_counts["email"],
            pii_counts["ip"],
            pii_counts["card"],
            pii_counts["phone"],
            spans_digest,
        ] += 1
    assert (
        collect_multiset(queries.personal_data(spark, corpus).drop("spans")) == expected
    )


def test_quality_verdicts(spark, corpus):
    result_df = queries.quality_verdicts(spark, corpus)
    assert collect_multiset(result_df.drop("kept", "failed")) == Counter(
        brute_force.quality_counts(texts(corpus))
    )
    assert result_df.filter(
        "kept IS NULL OR kept != (NOT base_failed AND failed = '')"
    ).isEmpty()
