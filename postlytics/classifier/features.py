"""Feature extraction for prepared posts: tokenization, vocabulary selection and vectorization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lit,
    ln,
    lower,
    regexp_extract_all,
    unwrap_udt,
)

from postlytics.operators.selection import top_ranked
from postlytics.session import truncate_lineage
from postlytics.sources.schemas import require_columns
from postlytics.sources.tables import literal_table

METADATA_FEATURES = ("mentions_count", "is_rt", "verified", "hour_of_day")
INPUT_COLUMNS = ("text_full", "hashtags_arr", *METADATA_FEATURES)

# URL fragments, markup and repost prefixes, ignored in addition to a language's stop words.
PLATFORM_STOP_WORDS = ("rt", "amp", "https", "http", "co", "www", "com")

# The vocabulary is part of the model, which every task holds in memory.
MAX_VOCAB_SIZE = 1 << 20

_MIN_ROWS_PER_PARTITION = 10_000


@dataclass(frozen=True)
class TermOptions:
    """Vectorizer options: minimum document frequency, vocabulary size and binary term counts."""

    min_df_tokens: int = 10
    vocab_size: int = 5000
    binary_cv: bool = True

    def __post_init__(self):
        if self.min_df_tokens < 0:
            raise ValueError(
                f"min_df_tokens must not be negative, but is {self.min_df_tokens}"
            )
        if not 1 <= self.vocab_size <= MAX_VOCAB_SIZE:
            raise ValueError(
                f"vocab_size must be 1 to {MAX_VOCAB_SIZE}, not {self.vocab_size}"
            )


def require_input_columns(posts: DataFrame) -> None:
    require_columns(posts.columns, INPUT_COLUMNS)


def prepare_model_input(posts: DataFrame) -> DataFrame:
    """Fill nulls in the six ``INPUT_COLUMNS``; other columns pass through.

    Null text becomes empty, null hashtags are dropped, and null or non-finite numbers become 0.
    """
    require_input_columns(posts)
    fill_exprs = {
        "text_full": "coalesce(text_full, '')",
        "hashtags_arr": "coalesce(array_compact(hashtags_arr), array())",
        **{
            name: f"if(abs(double({name})) < double('inf'), double({name}), 0D)"
            for name in METADATA_FEATURES
        },
    }
    return posts.withColumns({name: F.expr(expr) for name, expr in fill_exprs.items()})


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``tokens`` (runs of two or more letters or digits) and ``terms`` (tokens and hashtags).

    Stop words are not removed here. Training excludes them from the vocabulary, which is
    equivalent to removing them from every post and much cheaper.
    """
    tokens = regexp_extract_all(lower("text_full"), lit(r"[\p{L}\p{N}]{2,}"), 0)
    tokenized = df.withColumn("tokens", tokens)
    return tokenized.withColumn("terms", concat("tokens", "hashtags_arr"))


def build_stop_words(spark: SparkSession, words: DataFrame | None = None) -> DataFrame:
    """Return the platform stop words plus ``words`` (default: Spark's English list) as ``term``."""
    default_words = (
        StopWordsRemover.loadDefaultStopWords("english") if words is None else ()
    )
    builtin_df = literal_table(
        spark,
        ({"term": word} for word in (*PLATFORM_STOP_WORDS, *default_words)),
        "term string",
    )
    return (
        builtin_df
        if words is None
        else builtin_df.union(words.select(lower("word")).dropna())
    )


def count_terms(
    documents: DataFrame, stop_words: DataFrame, document_count: int | None = None
) -> DataFrame:
    """Return ``term, doc_freq, occurrences, idf`` for every term, excluding stop words.

    Each document emits its distinct terms followed by all its terms, so one aggregation yields
    both counts and only partial aggregates are shuffled. Pass ``document_count``, if known,
    to avoid a second scan of the documents.
    """
    counts = (
        documents.selectExpr("terms", "array_distinct(terms) AS once")
        .selectExpr(
            "size(once) AS distinct_terms", "posexplode(once || terms) AS (at, term)"
        )
        .groupBy("term")
        .agg(
            F.expr("count_if(at < distinct_terms) AS doc_freq"),
            F.expr("count_if(at >= distinct_terms) AS occurrences"),
        )
    )
    has_count = document_count is not None
    total_docs = (
        document_count if has_count else documents.selectExpr("count(*)").scalar()
    )
    idf = ln((total_docs + 1) / (col("doc_freq") + 1))
    return counts.join(stop_words, "term", "left_anti").withColumn("idf", idf)


def select_vocabulary(term_counts: DataFrame, options: TermOptions) -> DataFrame:
    """Select the most frequent terms that meet ``min_df_tokens`` and assign a ``term_index``.

    Ties are broken by term, so the result is deterministic, unlike ``CountVectorizer.fit``.
    """
    frequent_terms = term_counts.filter(col("doc_freq") >= options.min_df_tokens)
    ranked = top_ranked(
        frequent_terms, [desc("occurrences"), "term"], options.vocab_size
    )
    return ranked.selectExpr(
        "term", "rank - 1 AS term_index", "doc_freq", "occurrences", "idf"
    )


def collect_vocabulary(term_counts: DataFrame, options: TermOptions) -> list[Row]:
    """Collect the selected vocabulary, at most ``options.vocab_size`` rows, in index order."""
    entries = select_vocabulary(term_counts, options).collect()
    return sorted(entries, key=lambda entry: entry.term_index)


def build_text_stages(vocabulary: Sequence[Row], binary: bool) -> list[Transformer]:
    """Return the stages that turn ``terms`` into the IDF-weighted vector ``text_vector``."""
    terms = [entry.term for entry in vocabulary]
    idf_weights = Vectors.dense([entry.idf for entry in vocabulary])
    return [
        CountVectorizerModel.from_vocabulary(
            terms, "terms", "term_counts", binary=binary
        ),
        ElementwiseProduct(
            scalingVec=idf_weights, inputCol="term_counts", outputCol="text_vector"
        ),
    ]


def build_feature_pipeline(vocabulary: Sequence[Row], binary: bool) -> PipelineModel:
    """Return the pipeline that adds ``features``: vocabulary terms, then ``METADATA_FEATURES``."""
    stages = build_text_stages(vocabulary, binary) if vocabulary else []
    input_cols = (
        ["text_vector", *METADATA_FEATURES] if vocabulary else list(METADATA_FEATURES)
    )
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]
    )


def checkpoint_for_training(vectors: DataFrame, row_count: int) -> DataFrame:
    """Checkpoint the input of an iterative fit and coalesce it to avoid small partitions.

    This keeps the lineage short on every iteration, and a lost executor's partitions are
    read from the checkpoint instead of being tokenized again.
    """
    return truncate_lineage(vectors).coalesce(1 + row_count // _MIN_ROWS_PER_PARTITION)


def explode_nonzero_features(featurized: DataFrame, *keys: str) -> DataFrame:
    """Explode ``features`` into ``keys, feature_index, value`` rows, excluding zeros."""
    return (
        featurized.select(*keys, unwrap_udt("features").alias("vector"))
        .selectExpr(*keys, "vector.indices", "posexplode(vector.values) AS (at, value)")
        .filter("value != 0")
        .selectExpr(*keys, "coalesce(indices[at], at) AS feature_index", "value")
    )
