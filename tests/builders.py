"""Test data builders. All posts, accounts and malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlytics.operators.preparation import prepare
from postlytics.sources.schemas import CAPTURE
from postlytics.sources.tables import TABLES

START = datetime(2023, 9, 4)


def time_at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return the UTC time at the given offset from ``START``."""
    return START + timedelta(hours=hours, seconds=seconds)


def make_post(
    id,
    text="hello",
    *,
    ts=START,
    author=1,
    location=None,
    tags=(),
    mentions=(),
    likes=0,
    repost_of=None,
    collected_at=None,
    **overrides,
) -> dict:
    """Build a capture record with defaults for the values a test does not specify."""
    original = {"id": repost_of, "favorite_count": likes, "retweet_count": 0}
    return {
        "id": id,
        "text": text,
        "created_at": ts and ts.isoformat(),
        "favorite_count": likes,
        "retweet_count": 0,
        "user": {"id": author, "screen_name": f"user{author}", "location": location},
        "retweeted_status": original if repost_of else None,
        "entities": {
            "hashtags": [{"text": tag} for tag in tags],
            "user_mentions": [{"id": user_id} for user_id in mentions],
        },
        "file_name": "a.jsonl",
        "collected_at": collected_at or ts or START,
        **overrides,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = CAPTURE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def prepared(spark: SparkSession, *posts: dict) -> DataFrame:
    return prepare(make_df(spark, posts))


def write_parquet(path: Path, rows: list[dict], schema: StructType = CAPTURE) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables; those not given are empty."""
    for name, schema in TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_dump(folder: Path, name: str, lines: list) -> None:
    """Write a dump file, serializing dictionaries as JSON lines and writing strings verbatim."""
    text = "".join(
        f"{json.dumps(line) if isinstance(line, dict) else line}\n" for line in lines
    )
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = text.encode()
    path.write_bytes(
        gzip.compress(content) if name.lower().endswith(".gz") else content
    )


_TEXTS = (
    None,
    "",
    " ",
    "We NEED water",
    "please send boats",
    "a needle in the hay",
    "please\nsend",
    "Donate today &amp; volunteer",
    "supplies available",
    "offering beds",
    "power out again",
    "roads  closed",
    "the Bridge is flooded",
    "sewage",
    "RT @someone: hospital is dark",
    "rt @someone: lower case",
    " RT @late",
    "calm day 🌧 ÉTÉ Шторм あめ",
    "the of and",
    "100% sure",
    'she said "wait"\\ then\ttabs',
    "x 7 42 ² ½½ 𝒜 𝒜𝒜",
    "help " + "very long " * 400,
)
_LOCATIONS = (
    None,
    "",
    " ",
    "NYC",
    "New York, NY",
    "n.y.",
    "Lavo, TX",
    "Lavo, TX",
    "LAVO",
    "lavo tx usa",
    "Lavo (TX)",
    "Lavo TX (for now)",
    "Lavo TX",
    "Casper, WY",
    "Washington, D.C.",
    "City",
    "the big city, country",
    "(open",
    "Río Jome , Wyoming",
    "🌍",
    "lavo,",
)
_TAGS = (
    None,
    "",
    "Storm",
    "storm",
    "STORM",
    "Help",
    "relief",
    "Flood",
    "x",
    "ÉTÉ",
    "the",
    "a b",
)
_BAD_TIMES = (
    None,
    "",
    "unknown",
    "1694314504000",
    "Sun Sep 10 09:2",
    "Thu Sep 31 10:00:00 +0000 2023",
)


def _make_edge_case_capture(rng: random.Random) -> dict:
    def maybe_null(value, keep_probability=0.88):
        return value if rng.random() < keep_probability else None

    def sample_skewed_id(upper_bound: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(1, upper_bound)

    def sample_engagement_counts() -> dict:
        likes = maybe_null(rng.randrange(4))
        reposts = maybe_null(rng.randrange(3))
        return {"favorite_count": likes, "retweet_count": reposts}

    ts = time_at(
        rng.choice((0, 0, 0, 3, 5, 6, 23, 24, 26, 48, 100, 220)),
        rng.choice((0, 0, 1, 3599)),
    )
    local_ts = ts.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=-5.5))
    )
    timestamp_strings = (
        f"{ts:%a %b %d %H:%M:%S +0000 %Y}",
        f"{ts:%a %b}  {ts.day} {ts:%H:%M:%S} +0000 {ts.year} ",
        f"{local_ts:%a %b %d %H:%M:%S %z %Y}",
        local_ts.isoformat(),
        f"{ts:%Y-%m-%dT%H:%M:%S}.250Z",
        str(ts),
        rng.choice(_BAD_TIMES),
    )
    names = (None, "Ann", "ann", "Bo")
    mentions = [
        maybe_null(
            {"id": maybe_null(sample_skewed_id(150)), "screen_name": rng.choice(names)}
        )
        for _ in range(rng.choice((0, 0, 0, 1, 1, 3)))
    ]
    tags = [
        maybe_null({"text": rng.choice(_TAGS)})
        for _ in range(rng.choice((0, 0, 0, 1, 2, 6)))
    ]
    profile = {
        "id": maybe_null(sample_skewed_id(120)),
        "name": rng.choice(names),
        "screen_name": rng.choice(names),
        "location": rng.choice(_LOCATIONS),
        "verified": rng.choice((None, True, False)),
    }
    original = {
        "id": maybe_null(sample_skewed_id(1000)),
        "text": maybe_null("the original", 0.5),
        **sample_engagement_counts(),
    }
    collected_at = ts + timedelta(seconds=rng.choice((0, 5, 7200, 7201, 200_000)))
    return {
        "id": maybe_null(rng.randrange(1, 900), 0.97),
        "created_at": rng.choice(timestamp_strings),
        "text": rng.choice(_TEXTS),
        "extended_tweet": maybe_null({"full_text": rng.choice(_TEXTS)}, 0.2),
        "source": rng.choice(
            (None, "", "web", "WEB", "<a> <b>Two  Words</b>\n</a>", "relay <3")
        ),
        "lang": rng.choice((None, "en", "EN", "es")),
        **sample_engagement_counts(),
        "possibly_sensitive": rng.choice((None, True, False)),
        "in_reply_to_status_id": maybe_null(
            rng.randrange(1, rng.choice((12, 1000))), 0.7
        ),
        "user": maybe_null(profile),
        "retweeted_status": maybe_null(
            rng.choice((original, original, original, {})), 0.3
        ),
        "entities": maybe_null(
            {"user_mentions": maybe_null(mentions), "hashtags": maybe_null(tags)}
        ),
        "place": maybe_null(
            {"full_name": rng.choice(_LOCATIONS), "name": maybe_null("Busko", 0.5)},
            0.15,
        ),
        "file_name": f"{'Day' if collected_at.day % 2 else 'day'} {collected_at:%d_%H}.jsonl",
        "collected_at": collected_at,
    }


def make_edge_case_captures(count: int = 1200, seed: int = 7) -> list[dict]:
    """Generate captures from a few edge-case values, with many nulls, ties, duplicates and hot keys."""
    rng = random.Random(seed)
    rows = [_make_edge_case_capture(rng) for _ in range(count)]
    reply_cycles = {2001: 2001, 2002: 2003, 2003: 2002, 2004: 2003}
    rows += [
        make_post(id, in_reply_to_status_id=parent_id)
        for id, parent_id in reply_cycles.items()
    ]
    edge_case_file_names = enumerate(("0012", "", "a/b:c=d%20.json"), start=17)
    rows += [
        {"file_name": name, "collected_at": time_at(1, second)}
        for second, name in edge_case_file_names
    ]
    unique_rows = list(
        {(row.get("id"), row["collected_at"]): row for row in rows}.values()
    )
    captures = (
        unique_rows + rng.choices(unique_rows, k=count // 10) + [unique_rows[0]] * 40
    )
    rng.shuffle(captures)
    return captures


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    keywords = (
        None,
        "",
        "NEED",
        "need",
        "ed",
        "water ",
        "100%",
        ".",
        "storm",
        "été",
        "e\ns",
    )
    requests = [
        {
            "request_id": request_id,
            "received_at": time_at(request_id // 3),
            "text_full": rng.choice(_TEXTS),
            "hashtags_arr": rng.choice((None, [], [None], ["HELP"], ["help", "flood"])),
            "hour_of_day": rng.choice((None, -1.0, 13.5, 24.0, float("nan"))),
        }
        for request_id in range(40)
    ]
    return {
        "raw_posts": make_edge_case_captures(seed=seed),
        "hand_labels": [
            {
                "post_id": rng.randrange(1, 1000),
                "class_idx": rng.choice((None, -1, 0, 1, 2, 3, 4)),
                "labeled_at": time_at(rng.randrange(2)),
            }
            for _ in range(1500)
        ],
        "keyword_rules": [
            {
                "class_idx": rng.choice((None, 0, 1, 2, 3)),
                "kind": rng.choice((None, "text", "tag", "TEXT")),
                "keyword": rng.choice(keywords),
            }
            for _ in range(90)
        ],
        "stop_words": [{"word": word} for word in ("the", "THE", "Of", "and", "and")],
        "score_requests": requests + requests[::5],
        "delete_notices": [{"post_id": id} for id in (None, 3, *range(0, 1000, 3))],
    }
