"""Named queries that run each operator on the tables in a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Where
an operator returns full texts or lists, the query reports their SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from postlytics.llm.decontamination import find_contamination
from postlytics.llm.documents import broadcast_if_small, text_or_empty
from postlytics.llm.jaccard_join import JaccardJoin
from postlytics.llm.language_model import SCORE_COLUMNS, score_likelihood
from postlytics.llm.line_dedup import remove_similar_lines
from postlytics.llm.mixing import DomainClassifier, mix_domains
from postlytics.llm.pii import PiiDetector
from postlytics.llm.pii_rules import BASE_KINDS
from postlytics.llm.quality import judge_quality
from postlytics.llm.substring_dedup import remove_repeated_passages
from postlytics.llm.suffix_dedup import remove_repeated_bytes
from postlytics.llm.toxicity import ToxicityModel
from postlytics.sources.filesystem import escape_glob


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return remove_similar_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on a 90% split."""
    held_out = _is_held_out(folds=10)
    scored_df = score_likelihood(read_corpus_table(spark, data_dir), training=~held_out)
    return scored_df.select("doc_id", held_out.alias("held_out"), *SCORE_COLUMNS)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and summarise the result per document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        _total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count, upsampling low-resource languages."""
    rates_df = mix_languages(read_corpus_table(spark, data_dir))
    posterior = map_keys("posterior").alias("domains"), map_values("posterior").alias(
        "shares"
    )
    return rates_df.select(
        "doc_id", "lang", "source", "n_tokens", *posterior, "rate", "copies"
    )


def mix_languages(docs: DataFrame) -> DataFrame:
    """Weight languages by the square root of their size, training on rows with ``lang`` set."""
    classifier = DomainClassifier.fit(docs, "lang")
    return mix_domains(docs, classifier, classifier.flattened_shares(0.5))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on an 80% split of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(folds=5)
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    train_df = docs.select("doc_id", "text").join(
        broadcast_if_small(labels_df.distinct()), "doc_id"
    )
    scored_df = ToxicityModel.fit(train_df, "toxic").score(docs)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    join = JaccardJoin(shingle_words=4, similarity=0.85)
    components_df = join.components(read_corpus_table(spark, data_dir))
    return components_df.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of personal data in every document, with counts of the standard kinds."""
    docs = read_corpus_table(spark, data_dir)
    base_spans = F.filter("pii_spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    pii_df = PiiDetector.fit(docs).find(docs)
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents and summarise the result per document."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_length("removed_spans").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == 0


def _total_length(spans_col: str) -> Column:
    total = aggregate(
        spans_col, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return total.cast("long")
