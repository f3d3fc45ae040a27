"""Tests for column expressions on edge-case values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, struct

from postlytics.functions.places import canonical_place
from postlytics.functions.posts import device_name
from postlytics.functions.times import (
    HOUR,
    parse_post_time,
    period_start,
    utc_day,
    utc_hour_of_day,
)
from postlytics.sources.schemas import TEXT, record
from tests.builders import make_df
from tests.comparing import collect_rows

EXPECTED_TIMESTAMP = datetime(2023, 9, 6, 17, 45, 29)

TIMESTAMP_CASES = {
    "Wed Sep 06 17:45:29 +0000 2023": EXPECTED_TIMESTAMP,
    "Wed Sep 6 17:45:29 +0000 2023": EXPECTED_TIMESTAMP,
    "Wed\tSep  6 17:45:29  +0000 2023 \n": EXPECTED_TIMESTAMP,
    "Sunday Sep 06 17:45:29 +0000 2023": EXPECTED_TIMESTAMP,
    "Wed Sep 06 23:15:29 +0530 2023": EXPECTED_TIMESTAMP,
    "Sun Dec 31 23:00:00 -0400 2023": datetime(2024, 1, 1, 3),
    "2023-09-06T17:45:29Z": EXPECTED_TIMESTAMP,
    "2023-09-06 17:45:29 ": EXPECTED_TIMESTAMP,
    "2023-09-06T12:45:29-05:00": EXPECTED_TIMESTAMP,
    "2023-09-06T17:45:29.25": EXPECTED_TIMESTAMP.replace(microsecond=250_000),
    "2023-09-06T17:45:29.123456789Z": EXPECTED_TIMESTAMP.replace(microsecond=123_456),
    "2023-09-06": datetime(2023, 9, 6),
    "Wed sep 06 17:45:29 +0000 2023": None,
    "Wed SEP 06 17:45:29 +0000 2023": None,
    "Wed September 06 17:45:29 +0000 2023": None,
    "Wed Sep 31 17:45:29 +0000 2023": None,
    "Wed Sep 06 24:00:00 +0000 2023": None,
    "Wed Sep 06 17:45:29 +9900 2023": None,
    "Wed Sep 06 17:45:29 +0000 2023 extra": None,
    "Wed Sep 06 17:4": None,
    "2023-02-29": None,
    "0000-01-01": None,
    "2023-09-06T17:45": None,
    "2023": None,
    "17:45:29": None,
    "now": None,
    "1694314504000": None,
    "": None,
    None: None,
}

PLACE_CASES = {
    "New York, NY": "new york",
    "NYC": "new york",
    "N.Y.": "new york",
    "New York City, NY": "new york",
    "S.F., CA": "san francisco",
    "SF Bay": "san francisco bay",
    "transfer": "transfer",
    "ésf": "ésf",
    "L.A.": "los angeles",
    "Washington, D.C.": "washington",
    "washington d c": "washington",
    "Toronto, Ontario, Canada": "toronto",
    "  Río Jome ,Wyoming ": "río jome",
    "Houston (TX)": "houston",
    "Houston TX (for now)": "houston tx",
    "Charlotte\tNC": "charlotte",
    "Charlotte\xa0NC": "charlotte\xa0nc",
    "Lavo, LA USA": "lavo",
    "Lavo West Virginia USA": "lavo",
    "Casper, WY": "casper, wy",
    "Mexico City": "mexico",
    "Kansas City, MO": "kansas",
    "the big city, country": "the big",
    "electricity": "electricity",
    "West Virginia": "west",
    "Come in": "come",
    "NY, USA": "ny",
    "LA, CA": "la",
    "USA": "usa",
    "Thoplu's Ford,": "thoplus ford",
    "(open bracket": "(open bracket",
    "(offline)": "",
    "City": "",
    None: "",
    "Lavo" + ", tx" * 5000: "lavo",
    "Lavo" + " dc" * 200 + " x": "lavo" + " dc" * 200 + " x",
}


def evaluate(spark, values, column_fn) -> dict:
    df = make_df(spark, [{"value": value} for value in values], record(value=TEXT))
    return dict(collect_rows(df.select("value", column_fn(col("value")))))


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_timestamp_parsing_is_strict_under_any_parser_policy(spark, settings, policy):
    settings({"spark.sql.legacy.timeParserPolicy": policy})
    assert evaluate(spark, TIMESTAMP_CASES, parse_post_time) == TIMESTAMP_CASES


def test_hour_and_day_use_utc_for_pre_epoch_timestamps(spark):
    def extract_time_parts(text):
        ts = parse_post_time(text)
        return struct(
            period_start(ts, HOUR).alias("hour_ts"),
            utc_hour_of_day(ts).alias("hour"),
            utc_day(ts).cast("string").alias("day"),
        )

    (result,) = evaluate(spark, ["1969-12-31T23:59:59.5Z"], extract_time_parts).values()
    assert dict(result) == {
        "hour_ts": datetime(1969, 12, 31, 23),
        "hour": 23,
        "day": "1969-12-31",
    }


def test_normalizes_place_names(spark):
    assert evaluate(spark, PLACE_CASES, canonical_place) == PLACE_CASES


def test_device_name_strips_html_tags_and_extra_whitespace(spark):
    expected = {
        '<a href="x"> <b>Two  Words</b>\n</a>': "Two Words",
        "relay <3": "relay <3",
        "a <> b": "a <> b",
        "no\xa0break": "no\xa0break",
        "<a></a>": "",
        None: None,
    }
    assert evaluate(spark, expected, device_name) == expected
