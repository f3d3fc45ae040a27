"""Parse post timestamps and bucket them into UTC hours and days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# A capture is late when it is collected more than this many seconds after posting.
LATE_THRESHOLD_SECONDS = 2 * HOUR

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
# The catch-all alternative consumes any other format, so it cannot be parsed as a date.
_PLATFORM_TIMESTAMP_PATTERN = rf"(?s)\A(?:\S+\s+\w{{3}}\s+(\d\d?)\s+({_TIME_PATTERN})\s+([+-]\d{{4}})\s+({_YEAR_PATTERN})\s*|.*)\z"
_ISO_TIMESTAMP_PATTERN = rf"\A({_YEAR_PATTERN}-\d\d-\d\d(?:[T ]{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?)\s*\z"


def parse_post_time(created_at: Column) -> Column:
    """Read ``Wed Sep 06 17:45:29 +0000 2023`` or an ISO time; anything else is null.

    Both forms are rewritten to ISO text with an explicit offset and then cast, so neither
    the session's time zone nor its parser policy can change the result.
    """
    return coalesce(
        _platform_to_iso(created_at).try_cast("timestamp"),
        _iso_with_offset(created_at).try_cast("timestamp"),
    )


def _platform_to_iso(created_at: Column) -> Column:
    month_name = regexp_extract(created_at, r"\A\S+\s+(\w+)", 1)
    month = find_in_set(month_name, lit(",".join(MONTHS))).cast("string")
    template = concat(lit("$4-"), month, lit("-$1 $2$3"))
    return regexp_replace(created_at, lit(_PLATFORM_TIMESTAMP_PATTERN), template)


def _iso_with_offset(created_at: Column) -> Column:
    iso = regexp_extract(created_at, _ISO_TIMESTAMP_PATTERN, 1)
    iso_with_time = regexp_replace(iso, r"\A.{10}\z", "$0 00:00:00")
    return regexp_replace(iso_with_time, r"\A.{19}[.\d]*\z", "$0Z")


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Truncate ``ts`` to the start of its fixed-length period."""
    return timestamp_seconds(period_index(ts, seconds) * seconds)


def utc_hour_of_day(ts: Column | str) -> Column:
    return pmod(period_index(ts, HOUR), lit(24)).cast("int")


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    return unix_micros(end_ts) - unix_micros(start_ts)


def is_late_capture() -> Column:
    """Return whether a prepared capture is late, or null if its post timestamp is null."""
    return (
        micros_between("ts", "collected_at")
        > LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND
    )
