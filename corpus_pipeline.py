"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
Empty tables, nulls and duplicate rows are handled as documented on each stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from postlytics.llm.decontamination import find_contamination
from postlytics.llm.jaccard_join import JaccardJoin
from postlytics.llm.line_dedup import remove_similar_lines
from postlytics.llm.mixing import explode_copies
from postlytics.llm.quality import judge_quality
from postlytics.llm.queries import mix_languages, read_corpus_table
from postlytics.llm.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return _apply_preserving_columns(docs, lambda df: judge_quality(df).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents that lose all their text."""
    has_text_left = (size("removed_lines") == 0) | col("text").rlike(r"\S")
    deduped = _apply_preserving_columns(
        docs, lambda df: remove_similar_lines(df).filter(has_text_left)
    )
    return deduped.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, similarity=0.8).representatives(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target mix: one row per sampled copy, with its ``rate`` and ``copy``."""
    return explode_copies(mix_languages(docs)).drop("posterior", "copies")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    with Workspace(spark, "corpus") as workspace:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            materialize = (
                workspace.result if stage_number == len(STAGES) else workspace.table
            )
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator``, keeping its rows and ``text`` and restoring other columns from ``docs``.

    Extra columns are preserved even if their names collide with the operator's output columns.
    """
    passthrough = struct("*").withField("text", lit("")).alias("rest")
    result = operator(docs.select("doc_id", "text", "lang", "source", passthrough))
    restored_row = col("rest").withField("text", col("text"))
    return result.select(restored_row.alias("row")).select("row.*")
