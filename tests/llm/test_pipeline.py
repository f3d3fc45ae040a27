"""Test the pipeline end to end and check that all operators preserve passthrough columns."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from postlytics.llm.decontamination import find_contamination
from postlytics.llm.jaccard_join import JaccardJoin
from postlytics.llm.language_model import score_likelihood
from postlytics.llm.line_dedup import remove_similar_lines
from postlytics.llm.pii import PiiDetector
from postlytics.llm.quality import judge_quality
from postlytics.llm.queries import mix_languages, read_corpus_table
from postlytics.llm.substring_dedup import remove_repeated_passages
from postlytics.llm.suffix_dedup import remove_repeated_bytes
from postlytics.llm.toxicity import ToxicityModel
from postlytics.llm.workspace import Workspace
from postlytics.session import get_shared_folder
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_rows,
    collect_multiset,
    make_documents_df,
    write_corpus,
)

# The operators' intermediate and output column names, plus one name that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "doc _doc _FACT _value _group digest node row rest line start count a.b".split()
)
RESULT_COLUMN_NAMES = (
    "kept n_words matches removed_lines removed_spans score rate component_id".split()
)

OPERATORS = {
    "likelihood": lambda df: score_likelihood(df, lit(True), iterations=1),
    "bytes": remove_repeated_bytes,
    "mixing": mix_languages,
    "toxicity": lambda df: ToxicityModel.fit(df.withColumn("y", lit(1)), "y").score(df),
    "components": JaccardJoin().components,
    "personal data": lambda df: PiiDetector.fit(df).find(df),
    "passages": remove_repeated_passages,
    "lines": remove_similar_lines,
    "quality": judge_quality,
    "benchmark": lambda df: find_contamination(
        df, df.selectExpr("doc_id item_id", "text")
    ),
}


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES}
    )


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    text_gen = TextGenerator()
    clean_rows = [(n, text_gen.text(6, "north"), "north", "web") for n in range(40)]
    clean_rows += [
        (n, text_gen.text(6, "south"), "south", "web") for n in range(40, 45)
    ]
    benchmark_text = text_gen.line(30)
    unique_text = text_gen.text(5)
    near_duplicate_line = clean_rows[0][1].split("\n")[0] + "!"
    bad_rows = [
        (101, text_gen.text(6).replace(" ", "### "), "north", "web"),
        (102, f"{near_duplicate_line}\n{unique_text}", "north", "web"),
        (103, clean_rows[1][1], "north", "web"),
        (104, clean_rows[2][1].replace("\n", " "), "north", "web"),
        (105, f"{text_gen.text(5)} {benchmark_text}", "north", "web"),
    ]
    corpus_dir = write_corpus(
        tmp_path, clean_rows + bad_rows, benchmark=[(1, benchmark_text)]
    )
    docs_df, remaining_ids = read_corpus_table(spark, corpus_dir), []
    with Workspace(spark, "test") as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = workspace.table(stage(spark, docs_df, corpus_dir))
            assert docs_df.dtypes == read_corpus_table(spark, corpus_dir).dtypes
            remaining_ids.append(
                {row.doc_id for row in docs_df.filter("doc_id > 100").collect()}
            )
        expected = [row[:2] for row in clean_rows] + [(102, unique_text)]
        assert collect_multiset(docs_df, "doc_id", "text", "n_chars") == Counter(
            (*r, len(r[1])) for r in expected
        )
    assert remaining_ids == [{102, 103, 104, 105}, {102, 104, 105}, {102, 105}, {102}]

    lang_counts = collect_multiset(corpus_pipeline.run(spark, corpus_dir), "lang")
    assert lang_counts["north",] < 41 and lang_counts["south",] >= 10


def test_pipeline_handles_empty_table(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, awkward_corpus, name, stage
):
    docs_df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    result_df = stage(spark, docs_df, awkward_corpus)
    rows = result_df.collect()
    passthrough_cols = (
        INTERNAL_COLUMN_NAMES
        if name == "mixing"
        else INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    )
    assert {row[column] for row in rows for column in passthrough_cols} == {"mine"}
    assert name == "mixing" or result_df.columns == docs_df.columns
    id_counts = Counter(row.doc_id for row in rows)
    assert id_counts[11] == (1 if name == "jaccard_join" else 2)
    assert id_counts[13] == id_counts[15] == (name != "quality_rules")


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_all_rows_and_extra_columns(spark, name):
    # The last row's text is a synthetic byte sequence that is not valid UTF-8.
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), (99, "")])
    invalid_utf8 = lit(b"ab\xff\xc3 cd").cast("string")
    docs_df = docs_df.withColumn(
        "text", when(col("doc_id") == 99, invalid_utf8).otherwise(col("text"))
    )
    rows = OPERATORS[name](with_clashing_columns(docs_df)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs_df.collect()
    )
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    original_conf = spark.conf.getAll
    with Workspace(spark, "tidy") as workspace:
        result_df = workspace.result(workspace.table(spark.range(3)))
        assert list(Path(get_shared_folder(spark)).glob("tidy-work-*"))
    assert not list(Path(get_shared_folder(spark)).glob("tidy-work-*"))
    assert result_df.count() == 3
    assert all(spark.conf.get(key) == value for key, value in original_conf.items())
