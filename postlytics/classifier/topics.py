"""Recurring themes among the posts that no keyword catches, as candidates for new classes."""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrays_overlap,
    broadcast,
    col,
    desc,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    unwrap_udt,
)

from postlytics.classifier.clustering import fit_centroids, nearest_centroid
from postlytics.classifier.features import (
    INPUT_COLUMNS,
    TermOptions,
    count_terms,
    collect_vocabulary,
    prepare_model_input,
    build_text_stages,
    with_terms,
)
from postlytics.functions.keywords import OTHER
from postlytics.operators.labelling import filter_originals_by_class
from postlytics.operators.selection import (
    get_latest_captures,
    top_per_group,
    top_ranked,
)
from postlytics.session import truncate_lineage
from postlytics.sources.tables import literal_table

# Posts that hold none of their cluster's leading terms are clustered again on their own.
CLUSTERING_PASSES = 3
MAX_CENTROID_TERMS = 10

# How often every post moves to the theme that explains it best.
REFINEMENT_ITERATIONS = 4

# Clusters whose centres are at least this alike are one theme. While there are too many
# themes, related ones are united before any distinct one is given up.
SAME_TOPIC_COSINE = 0.6
RELATED_TOPIC_COSINE = 0.25

# A theme lists the terms that score at least this fraction of its best term's score.
MIN_RELATIVE_SCORE = 0.15

_POSTS_PER_TASK = 50_000
_URL_OR_MENTION_PATTERN = r"https?://\S*|@\w+"
_RESULT_SCHEMA = (
    "topic int, posts bigint, share double, terms array<string>, example string"
)


def discover_topics(
    captures: DataFrame,
    stop_words: DataFrame,
    topics: int = 40,
    terms_per_topic: int = 10,
    options: TermOptions = TermOptions(min_df_tokens=3, vocab_size=1 << 16),
) -> DataFrame:
    """Cluster the originals labelled other into at most ``topics`` themes, the largest first.

    Posts are short and about one thing, so they are clustered whole, by k-means on the
    cosine of their TF-IDF vectors; IDF alone damps common terms. Reposts are left out, or one
    viral post would be a theme, and so are links and handles. ``terms`` are those whose
    presence most sets the theme's posts apart from all others, and ``example`` is the post
    that holds most of them. Posts without a term of the vocabulary, which ``options`` defines,
    are counted in a row whose ``topic`` is null, so that ``posts`` adds up.
    """
    posts = _get_unlabelled_originals(captures).persist()
    try:
        all_posts = posts.count()
        words = count_terms(posts, stop_words).filter(col("term").rlike(r"\p{L}"))
        vocabulary = collect_vocabulary(words.filter("idf > 0"), options)
        vectors = _vectorize_posts(posts, vocabulary, all_posts) if vocabulary else None
    finally:
        posts.unpersist()
    left = all_posts - (0 if vectors is None else vectors.count())
    rest = [{"posts": left, "share": left / all_posts, "terms": []}] if left else []
    themeless = literal_table(captures.sparkSession, rest, _RESULT_SCHEMA)
    if vectors is None:
        return themeless
    members = _assign_topics(vectors, vocabulary, topics)
    return _summarize_topics(
        members, vocabulary, all_posts, topics, terms_per_topic
    ).union(themeless)


def _get_unlabelled_originals(captures: DataFrame) -> DataFrame:
    posts = get_latest_captures(
        captures, *INPUT_COLUMNS, among=filter_originals_by_class(captures, OTHER)
    )
    prose = prepare_model_input(posts).withColumns(
        {
            "text": col("text_full"),
            "text_full": regexp_replace("text_full", _URL_OR_MENTION_PATTERN, " "),
        }
    )
    return with_terms(prose).select(
        "id", "text", array_distinct("terms").alias("terms")
    )


def _vectorize_posts(
    posts: DataFrame, vocabulary: list[Row], all_posts: int
) -> DataFrame:
    """Add ``features`` to the posts that hold any term of the vocabulary.

    K-means draws its first centres by row position, so rows are laid out by their ids alone
    and the themes come out the same on any cluster.
    """
    to_unit_length = Normalizer(inputCol="text_vector", outputCol="features")
    return truncate_lineage(
        PipelineModel([*build_text_stages(vocabulary, binary=True), to_unit_length])
        .transform(posts)
        .filter(array_max(unwrap_udt("term_counts")["values"]) > 0)
        .select(*posts.columns, "term_counts", "features")
        .repartition(4 + all_posts // _POSTS_PER_TASK, "id")
        .sortWithinPartitions("id")
    )


def _assign_topics(vectors: DataFrame, vocabulary: list[Row], topics: int) -> DataFrame:
    """Give each post its theme as ``cluster``.

    Naive Bayes repeatedly moves each post to the draft theme that explains its terms best,
    which dissolves clusters that formed around a stray word. Only then is the number of themes
    brought down to ``topics``, so those never crowd out a small real one.
    """
    drafted = _assign_initial_clusters(vectors, 3 * topics)
    bayes = NaiveBayes(featuresCol="term_counts", smoothing=0.1)
    for _ in range(REFINEMENT_ITERATIONS):
        model = bayes.fit(drafted)
        drafted = model.transform(vectors).selectExpr(
            "prediction AS label", "term_counts"
        )
    frequencies = np.exp(model.theta.toArray())
    # Nearly all of the smoothing is taken out again, or it would make small themes look alike.
    frequencies -= 0.99 * frequencies.min(axis=1, keepdims=True)
    centres = frequencies * [entry.idf for entry in vocabulary]
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    theme_of = lit(_merge_similar_clusters(centres, np.exp(model.pi.toArray()), topics))
    model = bayes.fit(
        drafted.withColumn("label", get(theme_of, col("label").cast("int")))
    )
    members = model.transform(vectors).selectExpr(
        "prediction AS cluster", "id", "text", "terms"
    )
    return truncate_lineage(members)


def _assign_initial_clusters(vectors: DataFrame, clusters: int) -> DataFrame:
    """Return ``label, term_counts`` for the posts that k-means finds a fitting cluster for.

    Asked for just enough clusters, k-means tends to lump two themes together and split a
    third, so it is asked for more and alike ones are united. A small theme drowns among large
    ones, so what a pass leaves unexplained gets clusters of its own.
    """
    centres = []
    sizes = []
    drafts = []
    unexplained = vectors
    for _ in range(CLUSTERING_PASSES):
        found = fit_centroids(unexplained, clusters, seed=1)
        leading = from_json(
            lit(json.dumps(list(map(_get_top_term_indices, found)))),
            "array<array<int>>",
        )
        fits = arrays_overlap(
            unwrap_udt("features")["indices"], get(leading, "prediction")
        )
        assigned = unexplained.withColumn(
            "prediction", nearest_centroid(vectors.sparkSession, found)
        )
        centre = col("prediction") + len(centres)
        drafts.append(
            assigned.filter(fits).select(centre.alias("centre"), "term_counts")
        )
        members = dict(assigned.groupBy("prediction").count().collect())
        centres += list(found)
        sizes += [members.get(number, 0) for number in range(len(found))]
        unexplained = truncate_lineage(assigned.filter(~fits).drop("prediction"))
        if unexplained.isEmpty():
            break
    theme_of = lit(
        _merge_similar_clusters(np.array(centres), np.maximum(sizes, 1), len(centres))
    )
    label = get(theme_of, "centre").alias("label")
    return reduce(DataFrame.union, drafts).select(label, "term_counts")


def _get_top_term_indices(centre: np.ndarray) -> list[int]:
    """List the terms that weigh most in a centre, unless they weigh little beside its first."""
    heaviest = np.argsort(-centre, kind="stable")[:MAX_CENTROID_TERMS]
    return heaviest[centre[heaviest] >= MIN_RELATIVE_SCORE * centre.max()].tolist()


def _merge_similar_clusters(
    centres: np.ndarray, sizes: np.ndarray, topics: int
) -> list[int]:
    """Number each centre's theme, uniting until ``topics`` are left and no two are alike."""
    themes = [[number] for number in range(len(centres))]
    sums = centres * sizes[:, None]
    products = sums @ sums.T
    while len(themes) > 1:
        lengths = np.sqrt(products.diagonal())
        cosines = np.triu(products / np.outer(lengths, lengths), k=1)
        if cosines.max() >= (
            RELATED_TOPIC_COSINE if len(themes) > topics else SAME_TOPIC_COSINE
        ):
            choice = cosines.argmax()
        elif len(themes) > topics:
            # What the posts of two themes lose in similarity to their centre by sharing one.
            united = np.sqrt(np.add.outer(lengths**2, lengths**2) + 2 * products)
            loss = np.add.outer(lengths, lengths) - united
            choice = np.where(np.tri(len(themes), dtype=bool), np.inf, loss).argmin()
        else:
            break
        kept, absorbed = divmod(choice, len(themes))
        themes[kept] += themes.pop(absorbed)
        products[kept] += products[absorbed]
        products[:, kept] += products[:, absorbed]
        products = np.delete(np.delete(products, absorbed, axis=0), absorbed, axis=1)
    theme_of = {
        centre: theme for theme, members in enumerate(themes) for centre in members
    }
    return [theme_of[centre] for centre in range(len(centres))]


def _summarize_topics(
    members: DataFrame,
    vocabulary: list[Row],
    all_posts: int,
    topics: int,
    terms_per_topic: int,
) -> DataFrame:
    """Everything that is broadcast here has at most one row per cluster or vocabulary term."""
    overall = literal_table(
        members.sparkSession,
        (
            {"term": entry.term, "overall": entry.doc_freq / all_posts}
            for entry in vocabulary
        ),
        "term string, overall double",
    )
    sizes = members.groupBy("cluster").agg(expr("count(*) AS posts"))
    scored = (
        members.selectExpr("cluster", "explode(terms) AS term")
        .join(broadcast(overall), "term")
        .groupBy("cluster", "term", "overall")
        .count()
        .join(broadcast(sizes), "cluster")
        .withColumn("score", expr("count / posts * ln(count / posts / overall)"))
    )
    themes = truncate_lineage(
        top_per_group(scored, "cluster", [desc("score"), "term"], terms_per_topic)
        .withColumn("best", expr("max(score) OVER (PARTITION BY cluster)"))
        .filter(f"rank = 1 OR score >= best * {MIN_RELATIVE_SCORE}")
        .groupBy("cluster", "posts")
        .agg(expr("sort_array(collect_list(struct(rank, term))).term AS typical"))
    )
    fit = "struct(size(array_intersect(terms, typical)), -size(terms), id)"
    described = (
        members.join(broadcast(themes), "cluster")
        .groupBy("cluster", "posts", "typical")
        .agg(expr(f"max_by(text, {fit}) AS example"))
    )
    return top_ranked(described, [desc("posts"), "cluster"], topics).selectExpr(
        "rank AS topic",
        "posts",
        f"posts / {all_posts} AS share",
        "typical AS terms",
        "example",
    )
