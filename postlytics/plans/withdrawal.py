"""Apply delete notices to stored data and exclude the withdrawn posts from later loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from postlytics.operators import selection
from postlytics.session import materialize_table
from postlytics.sources.merged_table import MergedTable
from postlytics.sources.per_file import PerFileStore
from postlytics.sources.schemas import LONG, record


class PostIdLookup:
    """A lookup of stored ``post_id`` values, broadcast in joins when it is small enough.

    In each method, ``id_expr`` is the SQL expression that gives a row's post id.
    """

    def __init__(self, ids: DataFrame):
        self._count = ids.count() if ids.inputFiles() else 0
        self._few = self._count <= selection.MAX_BROADCAST_IDS
        self.ids = ids

    @classmethod
    def by(cls, notices: DataFrame) -> PostIdLookup:
        ids = notices.select(col("post_id").cast("long")).dropna().distinct()
        return cls(materialize_table(ids, "notices"))

    def left_out_of(self, df: DataFrame, id_expr: str = "id") -> DataFrame:
        """Return unmatched rows, including those with null ids, still clustered by ``file_name``."""
        if not self._count:
            return df
        remaining = self._join(df, expr(id_expr), "left_anti")
        return remaining if self._few else remaining.hint("rebalance", "file_name")

    def remove_from(self, store: PerFileStore, id_expr: str = "id") -> list[str]:
        """Delete matching posts, scanning only ids to find the files to rewrite; return those files."""
        if not self._count or not store.file_names():
            return []
        matched_files = self._join(store.read(), expr(id_expr), "left_semi").select(
            "file_name"
        )
        file_names = sorted(name for (name,) in matched_files.distinct().collect())
        if file_names:
            store.replace(self.left_out_of(store.read(file_names), id_expr), file_names)
        return file_names

    def _join(self, df: DataFrame, post_id: Column, how: str) -> DataFrame:
        ids = broadcast(self.ids) if self._few else self.ids
        return df.join(ids, post_id == ids["post_id"], how)


class WithdrawalLog:
    """The ids of all posts withdrawn so far. A notice may arrive long before its post does."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, record(post_id=LONG), sorted_by="post_id"
        )

    def add(self, lookup: PostIdLookup) -> None:
        """Append the ids that are not logged yet."""
        new_ids = lookup.ids.join(
            self._table.read_near(lookup.ids), "post_id", "left_anti"
        )
        if not new_ids.isEmpty():
            self._table.merge(new_ids)

    def read(self) -> PostIdLookup:
        return PostIdLookup(self._table.read())


def withdraw_posts(store: PerFileStore, notices: DataFrame) -> list[str]:
    """Delete stored rows whose id matches a notice's ``post_id`` and return the rewritten files.

    Idempotent: reapplying the same notices writes nothing. Rows with a null id are kept, as are
    reposts of and replies to a withdrawn post.
    """
    return PostIdLookup.by(notices).remove_from(store)
