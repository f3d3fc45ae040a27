"""Tests for column pruning and derived columns, especially on input with an incomplete schema."""

from postlytics.operators.cleaning import CLEANED_POST, DROPPED_COLUMNS, prune_columns
from postlytics.operators.preparation import DERIVED_SCHEMA, PREPARED_POST, prepare
from postlytics.operators.quality import field_presence
from postlytics.sources.schemas import POST, has_field
from tests.builders import make_df, make_edge_case_captures, make_post, prepared
from tests.comparing import collect_rows


def test_has_field_only_traverses_structs():
    assert has_field(POST, "retweeted_status.user.id")
    assert not has_field(POST, "user.missing")
    assert not has_field(POST, "id.more")
    assert not has_field(POST, "entities.hashtags.text")


def test_prune_columns_is_idempotent(spark):
    pruned_df = prune_columns(make_df(spark, make_edge_case_captures(100)))
    assert not set(pruned_df.columns) & set(DROPPED_COLUMNS)
    assert prune_columns(pruned_df).schema == pruned_df.schema
    assert collect_rows(prune_columns(pruned_df)) == collect_rows(pruned_df)


def test_prune_columns_accepts_any_subset_of_fields(spark):
    posts = spark.sql("""
        SELECT 1 AS id, true AS favorited, 'kept' AS extra,
            named_struct('followers_count', 5, 'name', 'Ann', 'id', 2) AS user,
            named_struct('lang', 'en') AS retweeted_status,
            named_struct('hashtags', array(named_struct('indices', array(1), 'text', 'a'), NULL),
                         'user_mentions', array(named_struct('indices', array(1)))) AS entities
    """)
    assert prune_columns(posts).first().asDict(recursive=True) == {
        "id": 1,
        "extra": "kept",
        "user": {"id": 2, "name": "Ann"},
        "entities": {"hashtags": [{"text": "a"}, None]},
    }
    assert (
        prune_columns(posts, drop_if_empty=False).first().retweeted_status.lang == "en"
    )
    assert prune_columns(posts, kept={"user": ["followers_count"]}).first().user == (5,)


def test_repost_flag_requires_non_null_struct_or_rt_prefix(spark):
    posts = [
        make_post(1),
        make_post(2, retweeted_status={}),
        make_post(3, "RT @ann: hi"),
        make_post(4, "rt @ann: hi"),
        make_post(5, None),
    ]
    flags = prepare(prune_columns(make_df(spark, posts))).select("id", "is_rt")
    assert dict(collect_rows(flags)) == {1: False, 2: True, 3: True, 4: False, 5: False}


def test_engagement_prefers_original_post_for_each_counter(spark):
    posts = prepared(
        spark,
        make_post(1, likes=2, retweet_count=3),
        make_post(2, likes=2, retweet_count=3, retweeted_status={"favorite_count": 10}),
        make_post(3, likes=None),
        make_post(4, likes=2**63 - 1, retweet_count=1),
    )
    assert dict(collect_rows(posts.select("id", "engagement"))) == {
        1: 5,
        2: 13,
        3: None,
        4: None,
    }


def test_prepare_treats_missing_fields_as_null(spark):
    posts = spark.sql("SELECT 'hi' AS text, named_struct('location', 'NYC') AS user")
    assert prepare(posts).select(*DERIVED_SCHEMA.names).first().asDict() == {
        **dict.fromkeys(DERIVED_SCHEMA.names),
        "text_full": "hi",
        "verified": False,
        "is_rt": False,
        "hashtags_arr": [],
        "mentions_count": 0,
        "has_mentions": False,
        "place": "NYC",
        "place_norm": "new york",
    }


def test_prepare_output_matches_declared_schema(spark):
    actual = dict(prepare(make_df(spark, [], CLEANED_POST)).dtypes)
    assert actual == {
        field.name: field.dataType.simpleString() for field in PREPARED_POST
    }


def test_field_missing_from_schema_is_reported_as_absent(spark):
    posts = spark.sql("SELECT 'a' AS file_name, '' AS text")
    assert sorted(collect_rows(field_presence(posts, ["text", "user.location"]))) == [
        ("a", "text", 1, 1, True),
        ("a", "user.location", 1, 0, False),
    ]
