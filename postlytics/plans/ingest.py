"""Ingest raw dump files into prepared posts, in two restartable stages.

Each stage processes all of its pending files in one Spark job. A file is pending until its
current version, identified by size and modification time, is marked complete in the stage's
output. The same call therefore handles an initial load, a restart, newly arrived files and
partially written files that have since been completed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json, udf

from postlytics.operators.cleaning import CLEANED_POST
from postlytics.operators.preparation import PREPARED_POST, prepare
from postlytics.plans.withdrawal import PostIdLookup, WithdrawalLog
from postlytics.session import run_concurrently
from postlytics.sources.dumps import (
    read_first_valid_lines,
    parse_valid_posts,
    list_dumps,
    read_posts,
)
from postlytics.sources.filesystem import FileInfo
from postlytics.sources.per_file import PerFileStore
from postlytics.sources.schemas import COLLECTED, TEXT, record, merge_schemas

_PREVIEW_ID_SQL = "from_json(value, 'id long').id"


@dataclass(frozen=True)
class StageResult:
    """Whether a stage ``ran`` or was ``skipped``, and the input files that it processed."""

    stage: str
    action: str
    files: tuple[str, ...]

    @classmethod
    def of(cls, stage: str, *updates: set[str] | None) -> StageResult:
        processed = [names for names in updates if names is not None]
        return cls(
            stage,
            "ran" if processed else "skipped",
            tuple(sorted(set().union(*processed))),
        )


class Ingest:
    """Cleans and prepares a landing folder into the three given output folders.

    Every post is stored with its file's modification time as ``collected_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        cleaned: str,
        previews: str,
        prepared: str,
    ):
        self._spark = spark
        self._landing = landing
        self.cleaned = PerFileStore(
            spark, cleaned, merge_schemas(CLEANED_POST, COLLECTED)
        )
        self.previews = preview_store(spark, previews)
        self.prepared = PerFileStore(
            spark, prepared, merge_schemas(PREPARED_POST, COLLECTED)
        )
        self._withdrawals = WithdrawalLog(spark, f"{cleaned}/_withdrawn")

    def run(self, redo: Collection[str] = ()) -> list[StageResult]:
        """Bring all outputs up to date. Files listed in ``redo`` are always reprocessed."""
        return [self.clean(redo), self.prepare()]

    def clean(self, redo: Collection[str] = ()) -> StageResult:
        """Drop corrupt lines and unused fields, and store the posts with a preview of each file.

        Files in ``redo`` are first marked pending in every stage, so the next run finishes them
        if this one is interrupted. Withdrawn posts are excluded.
        """
        spark, landing = self._spark, self._landing
        dumps = {file.name: file for file in list_dumps(spark, landing)}
        versions = {
            name: f"{dump.size}@{dump.modified_ms}" for name, dump in dumps.items()
        }
        if unknown := sorted(set(redo) - dumps.keys()):
            raise FileNotFoundError(f"Cannot redo files that are not inputs: {unknown}")
        for store in (self.prepared, self.previews, self.cleaned) if redo else ():
            store.mark_unfinished(redo)

        def load_posts(names: Collection[str]) -> DataFrame:
            df = read_posts(
                spark, landing, CLEANED_POST, [dumps[name] for name in names]
            )
            return self._withdrawals.read().left_out_of(df)

        def load_previews(names: Collection[str]) -> DataFrame:
            df = build_previews(spark, landing, [dumps[name] for name in names])
            return self._withdrawals.read().left_out_of(df, _PREVIEW_ID_SQL)

        outputs = ((self.cleaned, load_posts), (self.previews, load_previews))
        updates = run_concurrently(
            spark, lambda output: _process_pending_files(*output, versions), outputs
        )
        return StageResult.of("clean", *updates)

    def prepare(self) -> StageResult:
        """Derive the analysis columns for cleaned files that are marked complete."""
        versions = self.cleaned.complete_versions() or {}
        processed = _process_pending_files(
            self.prepared, lambda names: prepare(self.cleaned.read(names)), versions
        )
        return StageResult.of("prepare", processed)

    def withdraw(self, notices: DataFrame) -> dict[str, list[str]]:
        """Delete posts matching a notice's ``post_id`` and return each output's rewritten files.

        The ids are logged first, so later runs exclude those posts even if their file arrives
        late, changes or is reprocessed. A file whose first post is withdrawn has no preview.
        If the call is interrupted, retry it to finish the deletion.
        """
        lookup = PostIdLookup.by(notices)
        self._withdrawals.add(lookup)
        return {
            "cleaned": lookup.remove_from(self.cleaned),
            "previews": lookup.remove_from(self.previews, _PREVIEW_ID_SQL),
            "prepared": lookup.remove_from(self.prepared),
        }


def _process_pending_files(
    store: PerFileStore,
    build_df: Callable[[Collection[str]], DataFrame],
    versions: Mapping[str, str],
) -> set[str] | None:
    """Process the pending files and return their names, or None if the store is up to date."""
    completed = store.complete_versions()
    pending = {name for name, _ in versions.items() - (completed or {}).items()}
    if completed is not None and not pending:
        return None
    store.replace(build_df(sorted(pending)), pending)
    store.mark_complete({name: versions[name] for name in sorted(pending)})
    return pending


def preview_store(spark: SparkSession, folder: str) -> PerFileStore:
    """Return a store that holds one preview text file per input file."""
    return PerFileStore(spark, folder, record(value=TEXT), "text", wholetext="true")


def build_previews(
    spark: SparkSession, landing: str, files: Sequence[FileInfo]
) -> DataFrame:
    """Render each file's first cleaned post as indented JSON, without reading any further."""

    @udf("string")
    def indent_json(compact_json):
        return json.dumps(json.loads(compact_json), indent=2, ensure_ascii=False)

    first_posts = parse_valid_posts(
        read_first_valid_lines(spark, landing, files).hint("rebalance"), CLEANED_POST
    )
    compact_json = to_json(struct(*CLEANED_POST.names), {"ignoreNullFields": "false"})
    return first_posts.select("file_name", indent_json(compact_json).alias("value"))


def write_previews(spark: SparkSession, landing: str, folder: str) -> PerFileStore:
    """Write a preview of every dump in a landing folder without storing its cleaned posts."""
    store = preview_store(spark, folder)
    dumps = list_dumps(spark, landing)
    store.replace(build_previews(spark, landing, dumps), [dump.name for dump in dumps])
    return store


def read_previews(store: PerFileStore) -> DataFrame:
    """Return the stored previews with the fields that identify each post."""
    previews = store.read().selectExpr(
        "file_name", r"trim(TRAILING '\n' FROM value) AS preview"
    )
    return previews.withColumn("post", from_json("preview", CLEANED_POST)).select(
        "file_name",
        "post.id",
        "post.created_at",
        "post.text",
        "post.user.screen_name",
        "preview",
    )
