"""Shard a corpus by content so that identical text windows are co-located.

A per-shard index only finds duplicates within its shard, and searching all text against every
shard would be quadratic in corpus size. Instead, each window selects an *anchor* (a minimizer):
its fixed-length substring with the smallest hash. Identical windows select identical anchors.
Consecutive windows with the same anchor form a *passage*, and passages are sharded by anchor.

* A passage whose anchor occurs only once has no duplicates, so its text is never shuffled.
* Identical passages are deduplicated and shuffled as a single row.
* When too many distinct passages share an anchor, e.g. at boilerplate boundaries, they are
  split recursively with longer anchors. In the base case, each window is its own anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    octet_length,
    struct,
)
from xxhash import xxh3_64_intdigest

from postlytics.llm.arrays import (
    spans_to_mask,
    build_list_array,
    merge_spans,
    build_struct_array,
    rolling_hashes,
    find_row_indices,
    run_offsets,
)
from postlytics.llm.batches import Columns, BatchTransform, map_shards, map_texts
from postlytics.llm.documents import doc_key
from postlytics.llm.texts import Texts, Words
from postlytics.llm.workspace import Workspace

Tokenizer = Callable[[Texts], Texts | Words]

SPANS_SCHEMA = "array<struct<start:int,end:int>>"
MAX_VARIANTS = 512

_PASSAGE_KEY_COLUMNS = ["anchor", "fingerprint"]
_OCCURRENCE_COLUMNS = ["copies", "first_doc", "last_doc"]
_PASSAGE_STATS_SCHEMA = ", ".join(
    f"{name} long" for name in _PASSAGE_KEY_COLUMNS + _OCCURRENCE_COLUMNS
)
_TILE_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class DuplicateSpanFinder:
    """Find the text windows that ``search`` identifies as duplicates.

    ``split`` tokenizes text into bytes or words. ``search`` receives a shard of distinct
    passages, each with its occurrence count (``copies``) and the lowest and highest IDs of the
    documents containing it (``first_doc``, ``last_doc``), and returns ``passage_spans`` output.
    """

    split: Tokenizer
    window: int
    search: BatchTransform
    shard_bytes: int
    max_variants: int

    def spans(self, docs: DataFrame) -> DataFrame:
        """Search all shards and return ``(doc, spans)``. The spans may overlap."""
        texts = docs.filter(octet_length("text") >= self.window).select(
            doc_key(), "text"
        )
        texts = texts.toDF("owner", "text").selectExpr(
            "*", "1L AS copies", "owner.doc_id AS first_doc", "owner.doc_id AS last_doc"
        )
        with Workspace(docs.sparkSession, "repeats") as workspace:
            return workspace.result(
                self._repeats(texts, max(self.window * 5 // 8, 1), workspace)
                .groupBy(col("owner").alias("doc"))
                .agg(collect_set(struct("start", "end")).alias("spans"))
            )

    def _repeats(
        self, texts: DataFrame, choices: int, workspace: Workspace
    ) -> DataFrame:
        """Return duplicate spans ``(owner, start, end, from_doc)`` in documents or skewed passages.

        ``choices`` is the number of candidate anchors per window; fewer means longer anchors.
        """
        shared_passages = self._shared_passages(texts, choices, workspace)
        passages = workspace.table(self._distinct_with_text(shared_passages, texts))
        schema = "anchor long, fingerprint long, low int, high int, from_doc long"
        unskewed_passages = passages.filter("NOT crowded")
        duplicate_spans = workspace.table(
            map_shards(
                unskewed_passages, "anchor", self.search, schema, self.shard_bytes
            )
        )
        skewed_passages = passages.filter("crowded").withColumn(
            "owner", struct(*_PASSAGE_KEY_COLUMNS)
        )
        if not skewed_passages.isEmpty():
            nested_spans = self._repeats(
                skewed_passages.select(*texts.columns), max(choices // 16, 1), workspace
            )
            duplicate_spans = duplicate_spans.unionByName(
                workspace.table(_merge_passage_spans(nested_spans))
            )
        return (
            shared_passages.join(duplicate_spans, _PASSAGE_KEY_COLUMNS)
            .filter("from_doc IS NULL OR from_doc <= last_doc")
            .selectExpr(
                "owner",
                "start + low AS start",
                "start + high AS end",
                "if(from_doc > first_doc, from_doc, NULL) AS from_doc",
            )
        )

    def _shared_passages(
        self, texts: DataFrame, choices: int, workspace: Workspace
    ) -> DataFrame:
        """Materialize passage locations for repeated anchors, flagging skewed ones as ``crowded``."""
        owner_type = texts.schema["owner"].dataType.simpleString()
        split_fn = partial(_split_into_passages, self.split, self.window, choices)
        passages = map_texts(
            texts,
            split_fn,
            f"owner {owner_type}, start int, end int, {_PASSAGE_STATS_SCHEMA}",
        )
        passages = workspace.table(passages)
        is_skewed = (count("*") > self.max_variants) & lit(choices > 1)
        repeated_anchors = workspace.table(
            passages.groupBy(*_PASSAGE_KEY_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
            .groupBy("anchor")
            .agg(F.sum("copies").alias("copies"), is_skewed.alias("crowded"))
            .filter("copies > 1")
            .drop("copies")
        )
        return workspace.table(passages.join(repeated_anchors, "anchor"))

    def _distinct_with_text(
        self, shared_passages: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Deduplicate passages and extract each one's text from a single source row."""
        passages_by_owner = (
            shared_passages.groupBy(*_PASSAGE_KEY_COLUMNS, "crowded")
            .agg(
                F.min(struct("owner", "start", "end")).alias("place"),
                F.sum("copies").alias("copies"),
                F.min("first_doc").alias("first_doc"),
                F.max("last_doc").alias("last_doc"),
            )
            .select("*", "place.*")
            .groupBy("owner")
            .agg(
                collect_list(
                    struct(
                        "start",
                        "end",
                        *_PASSAGE_KEY_COLUMNS,
                        *_OCCURRENCE_COLUMNS,
                        "crowded",
                    )
                )
            )
            .toDF("owner", "passages")
        )
        source_texts = (
            texts.select("owner", "text")
            .join(passages_by_owner, "owner")
            .dropDuplicates(["owner"])
        )
        extract_fn = partial(_extract_passages, self.split)
        return map_texts(
            source_texts,
            extract_fn,
            f"{_PASSAGE_STATS_SCHEMA}, crowded boolean, text binary",
        )


def passage_spans(
    shard: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    from_doc: np.ndarray | None = None,
) -> Columns:
    """Build the output columns for duplicate spans within passages.

    A span applies to every document containing the passage, or only to IDs >= ``from_doc`` if set.
    """
    return {
        **{name: shard[name].take(row_indices) for name in _PASSAGE_KEY_COLUMNS},
        "low": starts,
        "high": ends,
        "from_doc": pa.nulls(len(row_indices)) if from_doc is None else from_doc,
    }


def flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-row span lists into row indices and batch-level start and end offsets."""
    row_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    starts, ends = (
        offsets[row_indices] + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    return row_indices, starts, ends


def merge_spans_per_row(spans: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Sort each row's spans and merge overlapping or adjacent ones."""
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(*flatten_spans(spans, padded_offsets)[1:])
    row_indices = find_row_indices(padded_offsets, starts)
    merged_spans = build_struct_array(
        start=starts - padded_offsets[row_indices],
        end=ends - padded_offsets[row_indices],
    )
    return build_list_array(row_indices, len(spans), merged_spans)


def _merge_passage_spans(spans: DataFrame) -> DataFrame:
    """Merge each passage's overlapping spans before they are joined to all its occurrences."""
    window_spec = Window.partitionBy("owner", "from_doc").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("owner", "from_doc", "run")
        .agg(F.min("start").alias("low"), F.max("end").alias("high"))
        .select("owner.*", "low", "high", "from_doc")
    )


def _split_into_passages(
    split: Tokenizer, window: int, choices: int, batch: pa.RecordBatch, texts: Texts
) -> Columns:
    """Split each text into runs of consecutive windows with the same anchor."""
    tokens = split(texts)
    symbols = tokens.symbols()
    hashes = rolling_hashes(symbols, window - choices + 1)
    anchor_positions = _sliding_argmin(hashes, choices)
    starts, ends = tokens.offsets[:-1], tokens.offsets[1:]
    has_full_window = ends - starts >= window
    is_valid_window = spans_to_mask(
        starts[has_full_window],
        ends[has_full_window] - window + 1,
        len(anchor_positions),
    )
    run_bounds = run_offsets(anchor_positions, is_valid_window)
    is_valid_run = is_valid_window[run_bounds[:-1]]
    starts, ends = (
        run_bounds[:-1][is_valid_run],
        run_bounds[1:][is_valid_run] + window - 1,
    )
    row_indices = find_row_indices(tokens.offsets, starts)
    symbol_view = memoryview(symbols)
    fingerprints = [
        xxh3_64_intdigest(symbol_view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        **{
            name: batch[name].take(row_indices)
            for name in ("owner", *_OCCURRENCE_COLUMNS)
        },
        "start": starts - tokens.offsets[row_indices],
        "end": ends - tokens.offsets[row_indices],
        "anchor": hashes[anchor_positions[starts]].view(np.int64),
        "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each ``width``-hash window, comparing high bits."""
    num_windows = max(len(hashes) - width + 1, 0)
    min_indices = np.empty(num_windows, np.uint32)
    positions = np.arange(min(len(hashes), _TILE_SIZE + width), dtype=np.uint64)
    widths = [1 << power for power in range((width - 1).bit_length())] + [width]
    for start in range(0, num_windows, _TILE_SIZE):
        minima = hashes[start : start + _TILE_SIZE + width - 1] & ~_POSITION_MASK
        minima |= positions[: len(minima)]
        for prev_width, next_width in pairwise(widths):
            minima = np.minimum(
                minima[: prev_width - next_width], minima[next_width - prev_width :]
            )
        min_indices[start : start + len(minima)] = (
            minima & _POSITION_MASK
        ) + np.uint64(start)
    return min_indices


def _extract_passages(split: Tokenizer, batch: pa.RecordBatch, texts: Texts) -> Columns:
    tokens = split(texts)
    _, starts, ends = flatten_spans(batch["passages"], tokens.offsets)
    passages = batch["passages"].flatten()
    fields = {field.name: passages.field(field.name) for field in passages.type}
    return {**fields, "text": tokens.excerpts(starts, ends)}
