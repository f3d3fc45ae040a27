"""Tests for byte- and word-level substring deduplication and benchmark contamination detection."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import size

from postlytics.llm.decontamination import find_contamination
from postlytics.llm.substring_dedup import remove_repeated_passages
from postlytics.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, collect_multiset, make_documents_df


def make_boilerplate_rows() -> list[tuple]:
    """Build documents that quote parts of one passage, some with shared suffixes, plus periodic texts."""
    generator = TextGenerator(4)
    passage = generator.words(160)
    suffixes = [generator.words(40) for _ in range(25)]
    rows = []
    for doc_id in generator.random.sample(range(100), 100):
        excerpt = passage[
            generator.random.choice([0, 0, 30, 111]) : generator.random.choice(
                [160, 140]
            )
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    generator.words(20) + excerpt + generator.random.choice(suffixes)
                ),
            )
        )
    return rows + [(200 + n, f"{n % 5} " + "la lo " * (70 + n % 7)) for n in range(40)]


def make_two_letter_rows() -> list[tuple]:
    rng = random.Random(5)
    return [
        (rng.randrange(30), " ".join(rng.choices("ab", k=length)))
        for length in range(60)
    ]


@pytest.mark.parametrize(
    "rows, width", [(make_boilerplate_rows(), 400), (make_two_letter_rows(), 25)]
)
def test_byte_dedup_matches_brute_force_with_skewed_anchors(spark, rows, width):
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), width, max_variants=2
    )
    expected = Counter(
        (row[0], *row[3:]) for row in brute_force.repeated_bytes(rows, width)
    )
    assert (
        collect_multiset(result, "doc_id", size("removed_spans"), "kept_bytes")
        == expected
    )


@pytest.mark.parametrize(
    "rows, width", [(make_boilerplate_rows(), 50), (make_two_letter_rows(), 12)]
)
def test_passage_dedup_matches_brute_force_with_skewed_anchors(spark, rows, width):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), width, max_variants=2
    ).collect()
    expected = Counter(
        (row[0], row[3]) for row in brute_force.repeated_passages(rows, width)
    )
    assert (
        Counter((row.doc_id, " ".join(row.kept_text.split())) for row in actual)
        == expected
    )


def test_byte_matches_require_min_length_within_one_document(spark):
    rows = [
        (1, "<abcdefgh>"),
        (2, "[abcdefgh]"),
        (3, "bcdefgh"),
        (4, "abcd"),
        (5, "efgh"),
    ]
    result = remove_repeated_bytes(
        make_documents_df(spark, [*rows, (6, "z" * 9), (7, "y" * 8)]), 8
    )
    expected = [b"<>", b"[]", b"bcdefgh", b"abcd", b"efgh", b"", b"y" * 8]
    assert collect_multiset(result, "doc_id", "kept_bytes") == Counter(
        enumerate(expected, start=1)
    )


def test_dedup_keeps_passage_in_earliest_document_and_preserves_whitespace(spark):
    rows = [(2, "x\n\na  b c\ny a b"), (1, "a b c a b c"), (3, "A b c")]
    actual = remove_repeated_passages(make_documents_df(spark, rows), 3).collect()
    assert {row.doc_id: (row.kept_text, row.removed_spans) for row in actual} == {
        1: ("a b c a b c", []),
        2: ("x\n\n\ny a b", [(1, 4)]),
        3: ("A b c", []),
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_maximal_matches_report_document_and_benchmark_offsets(spark, block_bytes):
    item_words = [f"w{i}" for i in range(40)]
    items = [
        (7, " ".join(item_words)),
        (10, "Short, item!"),
        (8, " ".join(item_words[10:24])),
    ]
    rows = [
        (1, " ".join(["x", *item_words[3:30], "y", "SHORT-item", *item_words[:12]])),
        (2, " ".join(item_words[:13] + ["z"] * 247)),
        (3, " ".join(item_words[:13] + ["z"] * 248)),
        (4, "short"),
        (5, "item"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = find_contamination(
        make_documents_df(spark, rows), benchmark, block_bytes=block_bytes
    )
    actual = {row.doc_id: row for row in result.collect()}
    assert actual[1].matches == [(1, 27, "7", 3), (8, 14, "8", 0), (29, 2, "10", 0)]
    assert (actual[1].n_hit, actual[1].longest_match, actual[1].item_ids) == (
        29,
        27,
        ["10", "7", "8"],
    )
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id].contaminated] == [
        1,
        2,
    ]
