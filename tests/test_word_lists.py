"""Tests that chunking rule and stop-word tables does not change the results."""

from postlytics.operators.word_lists import with_rule_label, remove_words
from postlytics.queries.inputs import prepared
from postlytics.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows


def test_chunked_rule_table_matches_unchunked_result(spark, odd_dir):
    posts_df = prepared(spark, odd_dir).select("id", "text_full", "hashtags_arr")
    rules_df = read_table(spark, odd_dir, "keyword_rules")
    expected_df = with_rule_label(posts_df, rules_df)
    assert expected_df.filter("matched_rules > 1").count() > 0
    assert_same_rows(
        collect_rows(with_rule_label(posts_df, rules_df, max_characters=20)),
        collect_rows(expected_df),
    )


def test_chunked_stop_word_removal_preserves_order_and_duplicates(spark):
    posts_df = spark.sql("SELECT array('b', 'the', 'a', 'of', 'b', 'and') AS terms")
    words_df = spark.sql("SELECT explode(array('the', 'of', 'and'))")
    assert collect_rows(
        remove_words(posts_df, "terms", words_df, max_characters=2)
    ) == [(("b", "a", "b"),)]
    assert collect_rows(
        remove_words(posts_df, "terms", words_df.limit(0))
    ) == collect_rows(posts_df)
