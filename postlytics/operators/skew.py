"""Salted joins for skewed keys, such as a viral post that accounts for much of the data.

Each row gets one of 64 salts. During aggregation, a 64-bit mask records the salts used by each
key, and the key's result is replicated to those salts only. A key with one row is replicated
once and a hot key is spread over 64 tasks, with no extra pass to detect hot keys. Both sides
reach the join through a plain shuffle, so adaptive query execution can still split a skewed
partition or broadcast a side that turns out to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

NUM_SALT_BUCKETS = 64


def add_salt(df: DataFrame, *spread_by: Column | str) -> DataFrame:
    """Salt rows by hashing columns that vary within a key. Salts are stable across task retries."""
    return df.withColumn("_salt", F.hash(*spread_by).bitwiseAND(NUM_SALT_BUCKETS - 1))


def collect_salts() -> Column:
    """Aggregate a group's salts into the bitmask required by ``join_salted``."""
    return expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def join_salted(
    salted: DataFrame, aggregated: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to ``aggregated``, which has one row and ``collect_salts`` mask per key."""
    replicated = (
        aggregated.selectExpr(
            "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _salt"
        )
        .filter("getbit(_salts, _salt) = 1")
        .drop("_salts")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame, key: str, *aggs: Column, spread_by: str
) -> DataFrame:
    """Add group aggregates to rows with a non-null key, avoiding a window's single task per key."""
    salted = add_salt(df, spread_by)
    return join_salted(salted, salted.groupBy(key).agg(*aggs, collect_salts()), [key])


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, *, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted join to a ``lookup`` table of any size with unique join keys."""
    salted = add_salt(df, spread_by)
    salts_by_key = salted.groupBy(key).agg(collect_salts())
    return join_salted(salted, salts_by_key.join(lookup, key), [key], how)
