"""Test operators that are trained on the corpus, using synthetic and held-out rows."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postlytics.llm import queries
from postlytics.llm.language_model import score_likelihood
from postlytics.llm.mixing import (
    POOLED_DOMAIN,
    DomainClassifier,
    explode_copies,
    mix_domains,
)
from postlytics.llm.pii import LabelModel, PiiDetector
from postlytics.llm.pii_rules import find_candidates
from postlytics.llm.quality import judge_quality
from postlytics.llm.toxicity import ToxicityModel
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    collect_multiset,
    make_documents_df,
    read_rows,
)


def test_hmm_captures_word_order_unlike_unigrams(spark):
    rng = random.Random(0)

    def make_alternating_tokens() -> list[str]:
        return [rng.choice(letters) for _ in range(80) for letters in ("abc", "xyz")]

    held_out_tokens = make_alternating_tokens()
    rows = [(doc_id, " ".join(make_alternating_tokens())) for doc_id in range(2, 60)]
    rows += [(0, " ".join(held_out_tokens)), (1, " ".join(sorted(held_out_tokens)))]
    scored_df = score_likelihood(
        make_documents_df(spark, rows), col("doc_id") > 1, iterations=12
    )
    original, reordered = scored_df.orderBy("doc_id").take(2)
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.score > reordered.score


def test_language_model_beats_unigrams_on_held_out_documents(spark, sample_dir):
    held_out_rows = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert np.mean([row.score > row.base_score for row in held_out_rows]) > 0.95


def test_scores_match_for_joined_and_in_memory_word_counts(spark):
    text_gen = TextGenerator()
    docs_df = make_documents_df(
        spark, [(doc_id, text_gen.text(3)) for doc_id in range(40)]
    )

    def compute_scores(listed_words: int) -> np.ndarray:
        options = dict(iterations=1, emitted_words=20, listed_words=listed_words)
        scored_df = score_likelihood(docs_df, col("doc_id") > 5, **options).orderBy(
            "doc_id"
        )
        return np.array(scored_df.select("n_known", "base_score", "score").collect())

    assert compute_scores(20) == pytest.approx(compute_scores(100_000), 1e-9)


def test_language_model_without_training_rows(spark):
    scored_df = score_likelihood(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(False), iterations=1
    )
    assert collect_multiset(scored_df, "n_tokens", "n_known", "base_score") == {
        (3, 0, 0.0): 1,
        (1, 0, 0.0): 1,
    }
    assert all(math.isfinite(row.score) for row in scored_df.collect())


@pytest.fixture(scope="module")
def three_languages(spark):
    text_gen = TextGenerator()
    langs = ["north"] * 300 + ["south"] * 60 + ["east"] * 40
    rows = [(doc_id, text_gen.text(3, lang), lang) for doc_id, lang in enumerate(langs)]
    rows += [
        (1000, "ka la", None),
        (1001, None, "east"),
        (1002, text_gen.text(3, "south"), None),
    ]
    docs_df = make_documents_df(spark, rows)
    return docs_df, DomainClassifier.fit(docs_df, "lang")


def token_shares(rows, weight_col: str) -> dict[str, float]:
    total_tokens = sum(row.n_tokens for row in rows)
    return {
        domain: sum(
            row[weight_col] * row.n_tokens * row.posterior[domain] for row in rows
        )
        / total_tokens
        for domain in rows[0].posterior
    }


def test_expected_and_sampled_token_shares_match_targets(three_languages):
    rates_df = mix_domains(*three_languages, {"north": 1, "south": 3}, epochs=0.8)
    rows = {row.doc_id: row for row in rates_df.collect()}
    targets = {"north": 0.2, "south": 0.6, "east": 0}
    assert token_shares(list(rows.values()), "rate") == pytest.approx(targets, abs=1e-3)
    assert token_shares(list(rows.values()), "copies") == pytest.approx(
        targets, abs=0.05
    )
    assert min(rows[1000].posterior[lang] for lang in ("north", "south")) > 0.1
    assert rows[1002].posterior["south"] > 0.99 and rows[1002].rate > 3
    assert rows[1001].posterior["east"] == pytest.approx(1 / 3)
    expected_copies = {
        (row.doc_id, copy + 1): 1 for row in rows.values() for copy in range(row.copies)
    }
    assert (
        collect_multiset(explode_copies(rates_df), "doc_id", "copy") == expected_copies
    )


def test_rates_converge_to_targets_with_soft_memberships(spark):
    rng = random.Random(0)
    train_df = make_documents_df(
        spark, [(1, "a a a b", "one"), (2, "a b b b", "other")]
    )
    docs_df = make_documents_df(
        spark, [(n, " ".join(rng.choices("aab", k=4))) for n in range(300)]
    )
    targets = {"one": 0.35, "other": 0.65}
    rows = mix_domains(
        docs_df, DomainClassifier.fit(train_df, "lang"), targets
    ).collect()
    assert token_shares(rows, "rate") == pytest.approx(targets, abs=2e-3)
    assert min(row.rate for row in rows) == 0


def test_mixing_caps_rates_and_rejects_unknown_domains(three_languages):
    rates_df = mix_domains(*three_languages, {"east": 1}, max_rate=2)
    assert rates_df.agg(F.min("rate"), F.max("rate")).first() == (0, 2)
    with pytest.raises(ValueError, match="west"):
        mix_domains(*three_languages, {"west": 1})


def test_pools_smallest_domains_when_max_domains_exceeded(spark):
    rows = [(n, f"word{n % 100} " * 9, f"lang{n % 100:02}") for n in range(110)]
    docs_df = make_documents_df(spark, rows)
    classifier = DomainClassifier.fit(docs_df, "lang", max_domains=12)
    assert classifier.domains == (POOLED_DOMAIN, *(f"lang{n:02}" for n in range(11)))
    assert classifier.word_counts.sum(axis=1).tolist() == [89 * 9, *[18] * 10, 9]
    result_rows = queries.mix_languages(docs_df).collect()
    assert len(result_rows) == 110
    assert sum(row.rate * row.n_tokens for row in result_rows) == pytest.approx(
        110 * 9, 1e-2
    )


def test_toxicity_recall_on_held_out_documents(spark, large_sample_dir):
    labels = dict(read_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = (
        queries.toxicity_scores(spark, large_sample_dir).filter("held_out").collect()
    )
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_character_ngrams_generalize_to_unseen_spellings(spark):
    # The insult is made up for the test.
    text_gen = TextGenerator()
    rows = [(n, text_gen.line(20) + " snorgleface" * (n % 4 == 0)) for n in range(200)]
    train_df = make_documents_df(spark, rows).withColumn("rude", col("doc_id") % 4 == 0)
    held_out_rows = [
        (1, f"{text_gen.text(200)} SNORGLEFACES!"),
        (2, text_gen.text(200)),
        (3, ""),
        (4, None),
    ]
    scored_df = (
        ToxicityModel.fit(train_df, "rude")
        .score(make_documents_df(spark, held_out_rows))
        .orderBy("doc_id")
    )
    scored_rows = scored_df.collect()
    assert [row.predicted for row in scored_rows] == [1, 0, 0, 0]
    assert scored_rows[2].score == scored_rows[3].score


def test_single_class_training_gives_constant_score(spark):
    docs_df = make_documents_df(
        spark, [(1, "some text"), (2, "other words")]
    ).withColumn("toxic", lit(0))
    scores = [
        row.score
        for row in ToxicityModel.fit(docs_df, "toxic").score(docs_df).collect()
    ]
    assert scores == pytest.approx([0.25, 0.25])


def test_expectation_maximization_recovers_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True), prior=0.3)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)


def test_standard_spans_match_reference_regexes_on_random_text():
    rng = random.Random(0)
    fragments = ["1", "25", "256", "007", "4111", "0000", "a.b", *"..@+- (é"]
    for _ in range(5000):
        text = "".join(
            rng.choices(fragments, [rng.random() ** 3 for _ in fragments], k=25)
        )
        actual = {span[:3] for span in find_candidates(text) if span.base}
        assert actual == set(brute_force.standard_spans(text)), text


@pytest.mark.parametrize("piece", ["a", "1", "1.", "a@", "+1 ", "Ab", "a-", '="'])
def test_pii_scan_runs_in_linear_time_on_repetitive_input(piece):
    start_time = time.process_time()
    list(find_candidates(piece * 200_000 + " 1 (at) @a.b"))
    assert time.process_time() - start_time < 10


def test_weak_supervision_redacts_pii_without_false_positives(spark):
    # All names, numbers and credentials are made up for the test.
    cases = {
        "é mail jo.x@mail.example.com now": "é mail [EMAIL] now",
        "pay 4111 1111 1111 1111 from 10.0.0.1": "pay [CARD] from [IP]",
        "please call (555) 010-4477 today": "please call [PHONE] today",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
        "signed by Maria Garcia, ssn 000-12-3456": "signed by [NAME], ssn [NATIONAL_ID]",
        "write to jo [at] example [dot] com": "write to [EMAIL]",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9": None,
        "version 300.1.2.3, order 1234567890123": None,
        "the General Public License of Foo Foo": None,
    }
    docs_df = make_documents_df(spark, list(enumerate(list(cases) * 20)))
    result_rows = PiiDetector.fit(docs_df).find(docs_df).collect()
    assert {row.text: row.redacted_text for row in result_rows} == {
        k: v or k for k, v in cases.items()
    }


def test_quality_thresholds_are_per_source_with_language_fallback(spark):
    text_gen = TextGenerator()

    def make_table_text() -> str:
        return "| ".join(text_gen.words(80))

    rows = [(n, text_gen.text(4), "north", "prose") for n in range(100, 300)]
    rows += [(n, make_table_text(), "north", "tables") for n in range(300, 330)]
    rows += [(n, make_table_text(), None, None) for n in range(400, 430)]
    rows += [
        (1, make_table_text(), "north", "prose"),
        (2, make_table_text(), "north", "rare source"),
        (3, make_table_text(), "rare language", "tables"),
        (4, text_gen.text(4).upper(), "north", "prose"),
        (5, " ".join(word * 5 for word in text_gen.words(80)), "north", "prose"),
    ]
    rejected_rows = (
        judge_quality(make_documents_df(spark, rows), min_group=20)
        .filter("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.failed_rules for row in rejected_rows} == {
        1: ["symbols"],
        2: ["symbols"],
        3: ["symbols"],
        4: ["capitals"],
        5: ["word_length"],
    }


def test_quality_rules_agree_with_unseen_labels(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    result_rows = (
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in result_rows if row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95
