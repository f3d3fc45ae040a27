"""Small test cases with hand-computed expected values, independent of the library's constants."""

import math

import pytest

from postlytics.classifier.features import build_stop_words
from postlytics.classifier.studies import suggest_keywords
from postlytics.operators import accounts, hashtags, labelling, metrics, places
from postlytics.operators.recovery import find_missing_originals
from postlytics.operators.word_lists import with_rule_label
from postlytics.sources.tables import TABLES
from tests.builders import time_at, make_df, make_post, prepared
from tests.comparing import assert_same_rows, collect_rows

# The phrases and hashtags that should identify requests, offers and damage reports.
EXPECTED_PHRASES = (
    "need,help,urgent,please send,request,rescue,shelter needed,trapped,asap,please",
    "donate,donations,volunteer,offering,provide,supplies available,fundraiser",
    "damage,flooded,power out,outage,sewage,water,roads closed,bridge,hospital",
)
EXPECTED_TAGS = (
    "help,rescue,needs,shelter",
    "donate,volunteer,relief,fundraiser",
    "flood,damage,powerout,water,sewage",
)


def hand_labels(spark, labels_by_id: dict[int, int]):
    rows = [
        {"post_id": id, "class_idx": idx, "labeled_at": time_at()}
        for id, idx in labels_by_id.items()
    ]
    return make_df(spark, rows, TABLES["hand_labels"])


def test_all_39_keywords_map_to_expected_class(spark):
    cases = [
        ("flood relief needle", [], 0),
        ("water", ["relief"], 1),
        ("flood", ["helps"], 3),
    ]
    rules = []
    for label, (phrases, tags) in enumerate(zip(EXPECTED_PHRASES, EXPECTED_TAGS)):
        cases += [(f"x{phrase.upper()}x", [], label) for phrase in phrases.split(",")]
        cases += [(None, [tag.title()], label) for tag in tags.split(",")]
        rules += [(label, "text", phrase) for phrase in phrases.split(",")]
        rules += [(label, "tag", tag) for tag in tags.split(",")]
    posts_df = prepared(
        spark, *(make_post(id, case[0], tags=case[1]) for id, case in enumerate(cases))
    )
    labelled_df = labelling.with_keyword_label(posts_df).orderBy("id")
    assert [label for (label,) in collect_rows(labelled_df.select("label"))] == [
        case[2] for case in cases
    ]
    catalogue_df = labelling.label_catalogue(posts_df).select(
        "class_idx", "kind", "keyword"
    )
    assert sorted(collect_rows(catalogue_df)) == sorted(rules) and len(rules) == 39


def test_split_uses_first_eight_hex_digits_of_id_md5(spark):
    # The MD5 of "1" starts with c4ca4238, of "2" with c81e728d and of "3" with eccbc87e.
    split_df = labelling.with_split(
        prepared(spark, make_post(1), make_post(2), make_post(3), make_post(None))
    )
    assert_same_rows(
        collect_rows(split_df.select("id", "bucket", "split")),
        [(1, 60, "train"), (2, 5, "train"), (3, 10, "train"), (None, 0, "train")],
    )
    boundary_df = labelling.with_split(prepared(spark, make_post(1)), train_percent=60)
    assert boundary_df.first().split == "test"


def test_metrics_for_small_confusion_matrix(spark):
    predictions = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 0), (1, 0), (2, 1)]
    matrix_df = metrics.build_confusion_matrix(
        spark.createDataFrame(predictions, "label int, pred int")
    )
    columns = ("class_idx", "tp", "fp", "fn", "tn", "precision", "recall", "f1")
    assert_same_rows(
        collect_rows(metrics.class_metrics(matrix_df).select(*columns)),
        [
            (0, 3, 2, 1, 2, 0.6, 0.75, 2 / 3),
            (1, 1, 2, 2, 3, 1 / 3, 1 / 3, 1 / 3),
            (2, 0, 0, 1, 7, 0.0, 0.0, 0.0),
            (3, 0, 0, 0, 8, 0.0, 0.0, 0.0),
        ],
    )
    overall_df = metrics.with_overall_metrics(matrix_df).select(
        "posts", "accuracy", "macro_f1"
    )
    assert_same_rows(collect_rows(overall_df), [(8, 0.5, 0.25)])


def test_substring_false_positive_lowers_rule_precision(spark):
    posts_df = prepared(
        spark,
        make_post(1, "need boats"),
        make_post(2, "pine needles"),
        make_post(3, "need tea"),
    )
    precision_df = labelling.rule_precision(
        posts_df, hand_labels(spark, {1: 0, 2: 3})
    ).filter("posts > 0")
    columns = ("keyword", "posts", "confirmed", "precision")
    assert collect_rows(precision_df.select(*columns)) == [("need", 2, 1, 0.5)]


def test_keyword_suggestions_are_scored_with_rule_matching_semantics(spark):
    posts = [make_post(id, "cot rafts", tags=["cot"]) for id in (1, 2, 3)]
    posts += [
        make_post(4, "apricot"),
        make_post(5, "cottage"),
        make_post(6, "liferafts"),
    ]
    labels_df = hand_labels(spark, {1: 0, 2: 0, 3: 0, 4: 3, 5: 3, 6: 0})
    assert collect_rows(
        suggest_keywords(prepared(spark, *posts), labels_df, build_stop_words(spark))
    ) == [
        (0, 1, "text", "rafts", 4, 4, 1.0),
        (0, 2, "tag", "cot", 3, 3, 1.0),
    ]


def test_rule_phrase_does_not_match_across_posts(spark):
    rules = [(1, "text", "Ab"), (2, "text", "ab"), (0, "tag", "x")]
    posts = [
        make_post(1, "🌊a"),
        make_post(2, "b"),
        make_post(3, None, tags=["X", "x"]),
        make_post(4, "abAB"),
    ]
    labelled_df = with_rule_label(
        prepared(spark, *posts).coalesce(1),
        spark.createDataFrame(rules, TABLES["keyword_rules"]),
    )
    actual = collect_rows(labelled_df.select("new_label", "matched_rules"))
    assert actual == [(3, 0), (3, 0), (0, 1), (1, 2)]


def test_needs_offers_and_lags_for_single_place(spark):
    def make_lavo_post(id, text, hour, **fields):
        return make_post(id, text, ts=time_at(hour), location="Lavo, TX", **fields)

    posts_df = prepared(
        spark,
        make_lavo_post(1, "help", 1, likes=2),
        make_lavo_post(1, "help", 1, likes=7, collected_at=time_at(9)),
        make_lavo_post(2, "rescue", 4, likes=5),
        make_lavo_post(3, "donate", 3, author=2),
        make_lavo_post(4, "outage", 0),
        make_lavo_post(5, "help", 0, repost_of=1),
    )
    assert collect_rows(places.needs_vs_offers(posts_df)) == [
        ("lavo", 2, 1, 1, 1, 1, time_at(1))
    ]
    assert collect_rows(places.top_requests(posts_df, 1)) == [
        ("lavo", 1, 1, 7, "help", "user1")
    ]
    assert sorted(collect_rows(places.request_to_offer_lag(posts_df))) == [
        (1, "lavo", time_at(1), 3, 7200),
        (2, "lavo", time_at(4), None, None),
    ]


def test_hashtag_and_mention_counts(spark):
    posts_df = prepared(
        spark,
        make_post(1, tags=["A", "b"], mentions=[8, 9], location="Lavo"),
        make_post(2, tags=["b", "a", "b"], mentions=[9], location="lavo", author=2),
        make_post(3, tags=["c", "a"]),
    )
    top_hashtags_df = hashtags.top_per_place(posts_df).select(
        "place", "rank", "hashtag", "uses"
    )
    assert sorted(collect_rows(top_hashtags_df)) == [
        ("lavo", 1, "b", 3),
        ("lavo", 2, "a", 2),
    ]
    assert [row[:3] for row in collect_rows(hashtags.used_together(posts_df, 2))] == [
        ("a", "b", 2)
    ]
    assert sorted(
        collect_rows(accounts.top_mentioned(posts_df).select("mentions"))
    ) == [(1,), (2,)]


def test_missing_original_uses_latest_non_null_value_per_field(spark):
    def make_repost(id, hour, /, **original_fields):
        return make_post(
            id,
            "donate",
            likes=99,
            collected_at=time_at(hour),
            retweeted_status=original_fields,
        )

    captures = [
        make_repost(
            None, 0, id=7, text="old", favorite_count=1, retweet_count=2, user={"id": 5}
        ),
        make_repost(
            2, 1, id=7, text="bridge down", created_at="2023-09-04", source="<a>web</a>"
        ),
        make_repost(1, 1, id=7, text="help", favorite_count=10, lang=""),
        make_repost(3, 2, id=1, text="captured"),
    ]
    assert collect_rows(find_missing_originals(make_df(spark, captures * 2))) == [
        (7, 5, time_at(0), "bridge down", "", "web", 12, 2, 2, time_at(0))
    ]
