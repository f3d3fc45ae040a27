"""Apply word lists stored in tables, such as proposed rules and stop words, to every post."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    least,
    lit,
    lower,
    pandas_udf,
    size,
    when,
)

from postlytics.functions.keywords import OTHER, PHRASES
from postlytics.session import truncate_lineage

MAX_BROADCAST_CHARACTERS = 1_000_000


def apply_word_list(
    posts: DataFrame,
    words: DataFrame,
    apply_chunk: Callable[[DataFrame, list[Row]], DataFrame],
    max_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Apply a word table, with the words in its first column, to posts in size-limited chunks.

    A typical list fits in one chunk and needs no shuffle. A longer list takes one pass over
    the posts per chunk, with a checkpoint in between, so every word is applied without any
    node holding more than about ``max_characters`` of the list.
    """
    entries, char_count = [], 0
    for entry in words.toLocalIterator():
        if char_count >= max_characters:
            posts = truncate_lineage(apply_chunk(posts, entries))
            entries, char_count = [], 0
        entries.append(entry)
        char_count += len(entry[0])
    return apply_chunk(posts, entries)


def remove_words(
    posts: DataFrame,
    column: str,
    words: DataFrame,
    max_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Remove ``words`` from an array column, preserving order and duplicates in the rest."""

    def filter_terms(df: DataFrame, entries: list[Row]) -> DataFrame:
        stop_words = [word for (word,) in entries]
        return df.withColumn(
            column, F.filter(column, lambda term: ~term.isin(stop_words))
        )

    return apply_word_list(posts, words, filter_terms, max_characters)


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with a known class and kind and a non-empty keyword; lowercase and deduplicate."""
    return (
        rules.where(col("class_idx").isin(*PHRASES))
        .where("kind IN ('text', 'tag') AND keyword != ''")
        .select(lower("keyword").alias("keyword"), "kind", "class_idx")
        .distinct()
    )


def with_rule_label(
    posts: DataFrame, rules: DataFrame, max_characters: int = MAX_BROADCAST_CHARACTERS
) -> DataFrame:
    """Add ``new_label`` and ``matched_rules`` to prepared posts using a table of rules.

    Tags are looked up in hash sets by built-in functions. Each text is scanned once for all
    phrases, so the cost per post is nearly independent of the number of rules.
    """

    def apply_rules(df: DataFrame, entries: list[Row]) -> DataFrame:
        phrases = [
            (rule.keyword, rule.class_idx) for rule in entries if rule.kind == "text"
        ]
        df = df.withColumn(
            "_phrases", _build_phrase_counter(phrases)(lower("text_full"))
        )
        match_counts = {
            label: col("_phrases")[f"of_{label}"] + _count_matching_tags(entries, label)
            for label in PHRASES
        }
        matched_labels = (
            when(count > 0, label) for label, count in match_counts.items()
        )
        updated_columns = {
            "new_label": least("new_label", *matched_labels),
            "matched_rules": sum(match_counts.values(), col("matched_rules")),
        }
        return df.withColumns(updated_columns).drop("_phrases")

    initialized = posts.withColumns({"new_label": lit(OTHER), "matched_rules": lit(0)})
    return apply_word_list(
        initialized, normalize_rules(rules), apply_rules, max_characters
    )


def _count_matching_tags(rules: list[Row], label: int) -> Column:
    tags = [
        rule.keyword for rule in rules if (rule.kind, rule.class_idx) == ("tag", label)
    ]
    return size(F.filter(array_distinct("hashtags_arr"), lambda tag: tag.isin(tags)))


def _build_phrase_counter(rules: list[tuple[str, int]]) -> Callable[[Column], Column]:
    """Build a pandas UDF that counts distinct phrases per text and class in one scan per batch."""
    phrase_to_idx = {phrase: idx for idx, phrase in enumerate(dict(rules))}
    phrase_lengths = np.array([len(phrase) for phrase in phrase_to_idx], int)
    class_matrix = np.zeros((len(phrase_to_idx), len(PHRASES)), np.int32)
    for phrase, label in rules:
        class_matrix[phrase_to_idx[phrase], label] = 1
    columns = [f"of_{label}" for label in PHRASES]

    @pandas_udf(", ".join(f"{column} int" for column in columns))
    def count_phrases(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase, idx in phrase_to_idx.items():
            automaton.add_word(phrase, idx)
        automaton.make_automaton()
        for texts in batches:
            texts = texts.fillna("")
            text_offsets = (texts.str.len().cumsum() - texts.str.len()).to_numpy()
            matches = automaton.iter("".join(texts)) if phrase_to_idx else ()
            match_ends, phrase = np.fromiter(matches, np.dtype((int, 2))).T
            row_idx = np.searchsorted(text_offsets, match_ends, side="right") - 1
            within_one_text = (
                match_ends + 1 - phrase_lengths[phrase] >= text_offsets[row_idx]
            )
            row_idx, phrase = np.unique(
                np.array([row_idx, phrase])[:, within_one_text], axis=1
            )
            counts = np.zeros((len(texts), len(columns)), np.int32)
            np.add.at(counts, row_idx, class_matrix[phrase])
            yield pd.DataFrame(counts, columns=columns)

    return count_phrases
