"""Test line deduplication, the Jaccard join and union-find, including multi-block clusters."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlytics.llm.components import find_connected_components
from postlytics.llm.jaccard_join import JaccardJoin
from postlytics.llm.line_dedup import MinHash, remove_similar_lines
from postlytics.llm.texts import Texts
from postlytics.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, collect_multiset, make_documents_df

TINY_BLOCKS = 40_000


def make_near_duplicates(words: int, most_edits: int, size: int = 150) -> list[tuple]:
    """Generate variants of one text with similarities above and below the thresholds."""
    text_gen = TextGenerator(3)
    variants = [text_gen.line(words)]
    for _ in range(size):
        parent = text_gen.random.choice(variants[:6])
        variants.append(text_gen.edited(parent, text_gen.random.randint(0, most_edits)))
    text_gen.random.shuffle(variants)
    return list(enumerate(variants))


def test_union_find_on_long_chain_and_skewed_star_graph(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (7, 7),
        (9000, 9000),
    ]
    with Workspace(spark, "test") as workspace:
        roots = collect_multiset(
            find_connected_components(
                spark.createDataFrame(edges, "a long, b long"), workspace
            )
        )
    expected = [(node, 0) for node in range(1, 300)] + [
        (leaf, 1000) for leaf in range(1001, 2000)
    ]
    assert roots == Counter(expected)


def test_lsh_banding_recall_at_threshold():
    text_gen = TextGenerator()
    lines = [text_gen.line(60)[:204] for _ in range(2000)]
    minhash = MinHash(Fraction(4, 5), shingle_chars=5, bands=20, band_rows=6)
    original, truncated = (
        Texts.of(pa.array([line[:end] for line in lines])) for end in (204, 164)
    )
    same_bucket = minhash.bucket_keys(original)[1] == minhash.bucket_keys(truncated)[1]
    assert same_bucket.reshape(20, -1).any(axis=0).mean() > 0.99


def test_line_dedup_matches_brute_force_on_large_cluster(spark):
    rows = make_near_duplicates(words=40, most_edits=5)
    result_df = remove_similar_lines(
        make_documents_df(spark, rows), block_bytes=TINY_BLOCKS
    )
    expected = brute_force.line_dedup(rows)
    assert 5 < sum(bool(row[3]) for row in expected) < 100
    assert collect_multiset(
        result_df, "doc_id", "n_lines", F.size("removed_lines"), "text"
    ) == Counter(expected)


def test_line_dedup_keeps_first_of_transitively_similar_lines(spark):
    line = TextGenerator().line(60)
    start = line[:200]
    middle = line[18:218]
    end = line[36:236]
    assert not brute_force.similar_pairs(
        [brute_force.shingles(x, 5) for x in (start, end)], 80
    )
    rows = [
        (2, f"{middle}\n\nab\nabc"),
        (1, f"ab\n{end}\n\n{start}\nab"),
        (None, "abc"),
    ]
    result_rows = remove_similar_lines(make_documents_df(spark, rows)).collect()
    assert {row.doc_id: (row.text, row.removed_lines) for row in result_rows} == {
        1: (f"ab\n{end}\n", [3, 4]),
        2: ("\nabc", [0, 2]),
        None: ("", [0]),
    }


def test_components_match_brute_force_on_large_cluster(spark):
    rows = make_near_duplicates(words=120, most_edits=4)
    result_df = JaccardJoin(4, 0.85, block_bytes=TINY_BLOCKS).components(
        make_documents_df(spark, rows)
    )
    expected = brute_force.jaccard_components(rows)
    assert 5 < len({row[2] for row in expected}) < 100
    assert collect_multiset(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == Counter(expected)


def test_links_returns_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicates(words=120, most_edits=3, size=60)
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    shingle_sets = [brute_force.shingles(text.split(), 5) for text in min_id_by_text]
    ids = list(min_id_by_text.values())
    expected = [
        tuple(sorted((ids[a], ids[b])))
        for a, b in brute_force.similar_pairs(shingle_sets, 80)
    ]
    result_df = JaccardJoin(block_bytes=TINY_BLOCKS).links(
        make_documents_df(spark, rows)
    )
    assert collect_multiset(result_df) == Counter(expected)


def test_link_counts_include_duplicates_but_not_transitive_matches(spark):
    words = TextGenerator().words(120)
    start, middle, end = (
        " ".join(words[offset : offset + 100]) for offset in (0, 8, 16)
    )
    rows = list(enumerate([start, start, middle, end, "alone", "", "", None]))
    result_df = JaccardJoin().link_counts(make_documents_df(spark, rows))
    assert collect_multiset(result_df, "doc_id", "n_links") == Counter(
        enumerate([2, 2, 3, 1, 0, 0, 0, 0])
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    result_df = JaccardJoin(4, 0.85).components(make_documents_df(spark, rows))
    assert collect_multiset(result_df, "doc_id", "component_id") == Counter(
        [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        remove_similar_lines(make_documents_df(spark, []), similarity=0)
