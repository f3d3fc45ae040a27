"""Tests for dump file discovery and parsing. The corrupt lines are synthetic."""

from postlytics.plans.quarantine import quarantine_corrupt_lines
from postlytics.sources.dumps import validate_lines, parse_lines, read_lines, read_posts
from postlytics.sources.schemas import POST
from tests.builders import write_dump
from tests.comparing import assert_same_rows, collect_rows

VALID_LINES = [
    "{}",
    ' \t{"id": 1}  ',
    '{"limit":{"track":7}}',
    '{"id":"not a number","text":"kept"}',
    '{"id":2,"user":"not a record","entities":{"hashtags":[1]}}',
    '{"id":3,"id":4}',
    '{"id":2,"x":{"a":1,"a":2},"user":"s"}',
    '{"id":4,"favorite_count":{"a":1,"a":2},"text":"t"}',
    '{"entities":{"hashtags":[[1],{"text":{}}],"symbols":{"a":[]}},"contributors":[{}],"id":6}',
    '{"id":5,"unparsed":"x","items":[],"good":false}',
]
CORRUPT_LINES = [
    '{"id":1,"text":"cut o',
    'ext":"cut at the start"}',
    '{"text":"a"}],"symbols":[]}}',
    '{"text":"a"},{"text":"b"}],"urls":[]}',
    '{"text":"a"}],"symbols":[{"text":"b"}',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1} trailing',
    '{"id":1,}',
    '{"id":NaN}',
    '{"user":{"verified":tru},"id":1}',
    '{"text":"raw\ttab"}',
    "{'id':1}",
    '[{"id":1}]',
    "null",
    "12",
    '"text"',
    "rate limited: wait 46",
    "rate limited: wait 46",
    "\xa0",
]


def test_valid_line_must_be_exactly_one_json_object(spark, tmp_path):
    write_dump(tmp_path, "a.json", [*CORRUPT_LINES, "", " \t", *VALID_LINES])
    lines = read_lines(spark, str(tmp_path))
    expected = [(line, False) for line in CORRUPT_LINES] + [
        (line, True) for line in VALID_LINES
    ]
    assert collect_rows(validate_lines(lines).select("line", "good")) == expected
    assert collect_rows(parse_lines(lines, POST).select("line", "good")) == expected


def test_quarantines_corrupt_lines_and_keeps_valid_lines(spark, tmp_path):
    write_dump(tmp_path / "in", "mixed.json", [*CORRUPT_LINES, "", *VALID_LINES])
    write_dump(tmp_path / "in", "broken.json", ["<html>"])
    result = quarantine_corrupt_lines(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(collect_rows(result.rejected)) == [
        ("broken.json", "<html>", 0, 1),
        *(
            ("mixed.json", line, len(VALID_LINES), len(CORRUPT_LINES))
            for line in sorted(CORRUPT_LINES)
        ),
    ]
    assert result.posts.columns == [*POST.names, "file_name", "collected_at"]
    valid_df = read_posts(spark, f"{tmp_path}/in")
    assert_same_rows(collect_rows(result.posts), collect_rows(valid_df))
    assert {(2, None), (4, "t")} <= set(collect_rows(valid_df.select("id", "text")))
    blank_count = 1
    total_count = read_lines(spark, f"{tmp_path}/in").count()
    assert valid_df.count() + result.rejected.count() + blank_count == total_count


def test_counters_parse_only_integers_and_digit_strings(spark, tmp_path):
    cases = [(12, 12), ("12", 12), ("007", 7), (-5, -5), (None, None)]
    cases += [
        (invalid, None)
        for invalid in ("100+", "-5", " 1", "", 1.5, 12.0, True, [1], {}, 10**20)
    ]
    lines = [
        {
            "id": 2**53 + 1,
            "favorite_count": raw,
            "retweeted_status": {"retweet_count": raw},
        }
        for raw, _ in cases
    ]
    write_dump(tmp_path, "a.json", lines)
    posts = read_posts(spark, str(tmp_path))
    assert collect_rows(
        posts.select("id", "favorite_count", "retweeted_status.retweet_count")
    ) == [(2**53 + 1, expected, expected) for _, expected in cases]


def test_preserves_file_names_with_special_characters(spark, tmp_path):
    landing = tmp_path / "landing [1]"
    input_files = [
        "a b+c%20.json",
        "q[1]{a,b}*.jsonl",
        "UP.JSON.GZ",
        "_hidden.json",
        ".dot ü.jsonl.gz",
    ]
    ignored_files = [
        "notes.txt",
        "a.json.tmp",
        "sub/a.json",
        "day=1/a.json",
        "dir.json/a.json",
    ]
    for name in input_files + ignored_files:
        write_dump(landing, name, [{"text": name}])
    posts = read_posts(spark, str(landing)).select("file_name", "text")
    assert sorted(collect_rows(posts)) == [(name, name) for name in sorted(input_files)]
