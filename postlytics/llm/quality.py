"""Quality rules with adaptive thresholds per language and source.

Each metric is summarised in a quantile sketch with logarithmic buckets (Masson et al., "DDSketch",
2019). Sketches merge by adding counts, so they aggregate before the shuffle, give the same
quantiles under any partitioning, and roll up from source to language and corpus level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from postlytics.llm.arrays import (
    count_per_row,
    factorize,
    offsets_to_row_indices,
    build_struct_array,
)
from postlytics.llm.batches import make_text_udf
from postlytics.llm.documents import (
    broadcast_if_small,
    unused_column_name,
    with_derived_columns,
)
from postlytics.llm.texts import NOT_SPACE, Texts, Words, byte_class
from postlytics.llm.workspace import Workspace

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_text_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = byte_class(*(bytes([symbol]) for symbol in b"#*$%&|<>"))
_CAPITALS = byte_class(b"A-Z")
_UTF8_CONTINUATION = byte_class(b"\x80-\xbf")
_CHUNK_BYTES = 1 << 18
_MAX_BROADCAST_GROUPS = 100_000

# Adjacent buckets differ by 2%, so quantile estimates have at most 1% relative error.
_BUCKET_RATIO = 1.02
_MIN_BUCKET_VALUE = 1e-6


class Rule(NamedTuple):
    """Rejects documents whose ``count / per`` ratio is an outlier within their group.

    ``tolerance`` is the minimum margin between a quartile and its outlier threshold. It avoids
    over-filtering low-variance groups, such as those whose documents contain no symbols.
    """

    name: str
    count: str
    per: str
    tolerance: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.2),
    Rule("repeated_lines", "n_dup_lines", "n_text_lines", 0.4),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    spread: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Add the ``with_text_counts`` columns, ``failed_rules`` and the ``kept`` flag.

    A rule fails when its value is more than ``spread`` interquartile ranges outside the quartiles
    for the document's ``lang`` and ``source``. Quartiles are computed over all rows that pass the
    base rule, including duplicates. A group with fewer than ``min_group`` such rows falls back to
    language-level thresholds, then to corpus-level ones if the language is also too small. Null
    is treated as a distinct language or source, and thresholds are inclusive. ``kept`` is true
    when the base rule and all other rules pass.

    The texts are scanned twice, and only shuffled if there are too many groups to broadcast.
    """
    counts_df = with_text_counts(docs)
    group_col = unused_column_name(counts_df, "_group")
    fences_col = unused_column_name(counts_df, "_fences")
    thresholds_df = broadcast_if_small(
        fit_thresholds(counts_df, rules, spread, min_group), _MAX_BROADCAST_GROUPS
    )
    joined_df = counts_df.withColumn(group_col, _group_key()).join(
        thresholds_df.toDF(group_col, fences_col), group_col, "left"
    )

    def flag_failure(rule: Rule) -> Column:
        bounds = col(fences_col)[rule.name]
        return when(~rule.value().between(bounds["low"], bounds["high"]), rule.name)

    return (
        joined_df.withColumn(
            "failed_rules", array_compact(array(*map(flag_failure, rules)))
        )
        .withColumn("kept", ~col("base_failed") & (F.size("failed_rules") == 0))
        .drop(group_col, fences_col)
    )


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each full text, splitting words on whitespace.

    ``word_chars`` counts code points in words; ``n_symbols``, characters in ``#*$%&|<>``;
    ``n_capitals``, letters A to Z; ``n_text_lines``, non-blank lines; ``n_dup_lines``, those that
    duplicate an earlier line; and ``n_repeat_words``, words covered by a repeated trigram.
    ``base_failed`` flags texts that are too short to evaluate (under 50 words, including null
    and empty texts) or in which more than half of the words are repeated.
    """
    fields = ",".join(f"{name}:long" for name in COUNT_COLUMNS)
    count_udf = make_text_udf(_count, f"struct<{fields}>", _CHUNK_BYTES)
    counts_df = with_derived_columns(
        docs, count_udf("text"), lambda row: {name: row[name] for name in COUNT_COLUMNS}
    )
    return counts_df.withColumn(
        "base_failed", F.expr("n_words < 50 OR 2 * n_repeat_words > n_words")
    )


def fit_thresholds(
    counts_df: DataFrame, rules: Sequence[Rule], spread: float, min_group: int
) -> DataFrame:
    """Return each ``group(lang, source)`` with ``fences``, a map from rule to ``(low, high)``."""
    buckets = create_map(
        *(expr for rule in rules for expr in (lit(rule.name), _log_bucket(rule)))
    )
    with Workspace(counts_df.sparkSession, "quality") as workspace:
        sketches = workspace.table(
            counts_df.filter("NOT base_failed")
            .select(
                _group_key().alias("group"), explode(buckets).alias("rule", "bucket")
            )
            .groupBy("group", "rule", "bucket")
            .count()
            .withColumns({"language": struct("group.lang"), "corpus": lit(0)})
        )
        compute_fences = partial(_compute_outlier_fences, sketches, rules, spread)
        return workspace.result(
            sketches.select("group", "language", "corpus")
            .distinct()
            .join(compute_fences("group", min_group), "group", "left")
            .join(compute_fences("language", min_group), "language", "left")
            .join(broadcast(compute_fences("corpus", 0)), "corpus")
            .select(
                "group",
                coalesce("of_group", "of_language", "of_corpus").alias("fences"),
            )
        )


def _group_key() -> Column:
    return struct("lang", "source")


def _log_bucket(rule: Rule) -> Column:
    return F.round(
        log(greatest(rule.value(), lit(_MIN_BUCKET_VALUE))) / math.log(_BUCKET_RATIO)
    )


def _compute_outlier_fences(
    sketches: DataFrame, rules: Sequence[Rule], spread: float, level: str, min_rows: int
) -> DataFrame:
    """Roll the sketches up to ``level`` and compute Tukey fences from their quartiles."""
    window = Window.partitionBy(level, "rule")
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)

    def estimate_quantile(probability: float) -> Column:
        return F.pow(
            _BUCKET_RATIO, F.min(when(col("share") >= probability, col("bucket")))
        )

    def compute_bounds(rule: Rule) -> Column:
        q1, q3 = col("lower"), col("upper")
        margin = greatest(spread * (q3 - q1), lit(rule.tolerance))
        low = q1 - margin if rule.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (q3 + margin).alias("high"))
        return when(col("rule") == rule.name, bounds)

    quartiles = estimate_quantile(0.25).alias("lower"), estimate_quantile(0.75).alias(
        "upper"
    )
    entry = struct("rule", coalesce(*map(compute_bounds, rules)))
    return (
        sketches.groupBy(level, "rule", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("share", cdf)
        .groupBy(level, "rule")
        .agg(*quartiles, F.sum("count").alias("n"))
        .filter(col("n") >= min_rows)
        .groupBy(level)
        .agg(map_from_entries(collect_list(entry)).alias(f"of_{level}"))
    )


def _count(texts: Texts) -> pa.Array:
    def count_bytes(byte_table: bytes) -> np.ndarray:
        return count_per_row(texts.marks(byte_table), texts.offsets)

    words = texts.words()
    lines_per_doc = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.to_arrow().to_pylist()
    ]
    return build_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=count_bytes(NOT_SPACE) - count_bytes(_UTF8_CONTINUATION),
        n_symbols=count_bytes(_SYMBOLS),
        n_capitals=count_bytes(_CAPITALS),
        n_text_lines=[len(lines) for lines in lines_per_doc],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_doc],
        n_repeat_words=count_per_row(_repeated_trigram_mask(words), words.offsets),
    )


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    codes = factorize(words.to_arrow())
    rows = offsets_to_row_indices(words.offsets)
    size = len(codes)
    bigrams = factorize((rows[:-2] * size + codes[:-2]) * size + codes[1:-1])
    starts = np.flatnonzero(
        (np.bincount(bigrams)[bigrams] > 1) & (rows[:-2] == rows[2:])
    )
    trigrams = factorize(bigrams[starts] * size + codes[starts + 2])
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(size, bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
