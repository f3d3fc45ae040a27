"""Reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from postlytics.operators.graphs import find_roots
from postlytics.operators.labelling import with_keyword_label
from postlytics.operators.selection import get_latest_captures, prefilter_by_ids
from postlytics.operators.skew import add_salt, join_salted, collect_salts


def thread_roots(captures: DataFrame) -> DataFrame:
    """Resolve each reply to its thread's root post and that post's label.

    ``captures`` must be prepared without cleaning, which drops ``in_reply_to_status_id``.
    If the root post was never captured, its id is still used as the thread id. A reply whose
    parent chain contains a cycle has nulls in every column except ``id``.
    """
    posts = get_latest_captures(captures, "in_reply_to_status_id").toDF(
        "node", "parent"
    )
    reply_roots = find_roots(posts.filter("parent IS NOT NULL"))
    replies = add_salt(reply_roots.toDF("id", "thread_id", "depth"), "id")
    root_captures = prefilter_by_ids(captures, reply_roots.select("root"))
    root_labels = get_latest_captures(with_keyword_label(root_captures), "label")
    threads = (
        replies.groupBy("thread_id")
        .agg(expr("count(*) AS thread_replies"), collect_salts())
        .join(root_labels.toDF("thread_id", "thread_label"), "thread_id", "left")
        .withColumn("thread_seen", isnotnull("thread_label"))
    )
    return join_salted(replies, threads, ["thread_id"], "left").select(
        "id", "thread_id", "depth", "thread_seen", "thread_label", "thread_replies"
    )
