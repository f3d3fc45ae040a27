"""Benchmark contamination detection in training documents, using per-shard suffix arrays."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from postlytics.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_row_ranges,
    concat_ranges,
    build_struct_array,
    find_row_indices,
    run_offsets,
)
from postlytics.llm.batches import make_text_udf
from postlytics.llm.documents import doc_key, join_doc_attributes, with_derived_columns
from postlytics.llm.suffixes import sort_suffixes, add_terminators
from postlytics.llm.texts import LOWER_ALPHANUMERIC, Texts, Words
from postlytics.llm.workspace import Workspace

_SHARD_BYTES = 2 << 20
_MATCH_RESULT_SCHEMA = "struct<n_words:long,matches:array<struct<start:int,length:int,item_id:string,item_start:int>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find verbatim passages of ``benchmark(item_id, text)`` in every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters
    lowercased. A match spans at least ``window`` words, or the entire item if it is shorter.
    A suffix array is built per document shard and binary-searched for each item's suffixes.

    Adds ``matches`` (all maximal matches, with word positions in the document and the item),
    ``longest_match``, ``n_words``, ``n_hit`` (words covered by a match), ``item_ids`` (distinct,
    sorted as strings) and ``contaminated`` (matches cover at least ``min_percent`` of the words).
    Null texts and texts without words never match. Items with a null id count toward ``n_hit``
    but are omitted from ``item_ids``.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``, and the documents are
    scanned once per block. A single block requires no shuffle.
    """
    if window < 1:
        raise ValueError("window must be positive")
    search_exprs = (
        make_text_udf(
            _BenchmarkIndex(block, window).search, _MATCH_RESULT_SCHEMA, _SHARD_BYTES
        )("text")
        for block in _blocks(benchmark, block_bytes)
    )
    matches_df = with_derived_columns(
        docs,
        next(search_exprs),
        lambda result: {name: result[name] for name in ("n_words", "matches")},
    )
    if (extra_matches_df := _materialize_matches(docs, search_exprs)) is not None:
        matches_df = join_doc_attributes(
            matches_df,
            extra_matches_df,
            lambda attrs: {
                "matches": concat("matches", coalesce(attrs["matches"], array()))
            },
        )
    matches, n_hit = col("matches"), col("n_hit")
    return (
        matches_df.withColumn("matches", sort_array(matches))
        .withColumn("n_hit", _count_covered_words(matches))
        .withColumn("longest_match", coalesce(array_max(matches["length"]), lit(0)))
        .withColumn(
            "item_ids", sort_array(array_distinct(array_compact(matches["item_id"])))
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(n_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()


def _materialize_matches(
    docs: DataFrame, search_exprs: Iterator[Column]
) -> DataFrame | None:
    """Run the searches sequentially and return ``(doc, matches)``, or None without searches."""
    with Workspace(docs.sparkSession, "contamination") as workspace:
        union_df = None
        for search_expr in search_exprs:
            results_df = docs.select(doc_key().alias("doc"), search_expr.alias("found"))
            matches_df = workspace.table(
                results_df.select("doc", explode("found.matches").alias("match"))
            )
            union_df = matches_df if union_df is None else union_df.union(matches_df)
        if union_df is None:
            return None
        return workspace.result(
            union_df.groupBy("doc").agg(collect_set("match").alias("matches"))
        )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def make_accumulator(n_covered: Column, max_end: Column) -> Column:
        return struct(n_covered.alias("words"), max_end.alias("reach"))

    def merge_match(acc: Column, match: Column) -> Column:
        start = greatest(acc["reach"], match["start"])
        end = greatest(acc["reach"], match["start"] + match["length"])
        return make_accumulator(acc["words"] + end - start, end)

    return aggregate(matches, make_accumulator(lit(0), lit(0)), merge_match)[
        "words"
    ].cast("long")


def _tokenize(texts: Texts) -> Words:
    return texts.lowered().words(LOWER_ALPHANUMERIC)


class _BenchmarkIndex:
    """Index of the suffixes in one benchmark block that are long enough to start a match."""

    def __init__(self, block: pa.Table, window: int):
        words = _tokenize(Texts.of(block["text"].combine_chunks()))
        encoded = words.to_arrow().dictionary_encode()
        self._ids = block["item_id"].combine_chunks()
        self._offsets = words.offsets
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        lengths = np.diff(words.offsets)
        self._needed = np.minimum(lengths, window)
        self._suffix_counts = np.where(lengths > 0, lengths - self._needed + 1, 0)

    def search(self, shard: Texts) -> pa.Array:
        """Return the word count and maximal matches for each document in a shard."""
        words = _tokenize(shard)
        encoded = words.to_arrow().dictionary_encode()
        symbols, offsets = add_terminators(encoded.indices.to_numpy(), words.offsets)
        shard_codes = pc.index_in(self._vocabulary, encoded.dictionary)
        pattern = pc.add(shard_codes, 1).fill_null(-1).to_numpy()[self._codes]

        raw_matches = [
            np.empty((4, 0), np.int64),
            *self._maximal_matches(symbols, pattern),
        ]
        raw_matches = np.concatenate(raw_matches, axis=1)
        position, length, item_idx, item_start = raw_matches[
            :, np.argsort(raw_matches[0])
        ]
        rows = find_row_indices(offsets, position)
        matches = build_struct_array(
            start=position - offsets[rows],
            length=length,
            item_id=self._ids.take(item_idx),
            item_start=item_start,
        )
        return build_struct_array(
            n_words=np.diff(words.offsets),
            matches=build_list_array(rows, len(shard), matches),
        )

    def _maximal_matches(
        self, symbols: np.ndarray, pattern: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Merge occurrences of consecutive suffixes into maximal matches, in batches of items."""
        suffix_array, _ = sort_suffixes(symbols)
        suffix_offsets = lengths_to_offsets(self._suffix_counts)
        items = offsets_to_row_indices(suffix_offsets)
        starts = concat_ranges(self._offsets[:-1], self._suffix_counts)
        low, high = _search_suffix_array(
            symbols, suffix_array, pattern, starts, self._needed[items]
        )
        counts = high - low
        for start_item, end_item in chunk_row_ranges(
            lengths_to_offsets(counts)[suffix_offsets], len(symbols)
        ):
            batch = np.arange(suffix_offsets[start_item], suffix_offsets[end_item])
            suffix = np.repeat(batch, counts[batch])
            shift = suffix_array[concat_ranges(low[batch], counts[batch])] - suffix
            sort_order = np.lexsort((suffix, shift))
            suffix = suffix[sort_order]
            shift = shift[sort_order]
            runs = run_offsets(shift, items[suffix], suffix - np.arange(len(suffix)))
            suffix = suffix[runs[:-1]]
            shift = shift[runs[:-1]]
            item_idx = items[suffix]
            length = np.diff(runs) - 1 + self._needed[item_idx]
            yield np.array(
                [
                    suffix + shift,
                    length,
                    item_idx,
                    starts[suffix] - self._offsets[item_idx],
                ]
            )


def _search_suffix_array(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    pattern: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Find each ``pattern`` slice's suffix array interval by vectorised per-word binary search."""
    intervals = np.tile([[0], [len(suffix_array)]], len(starts))
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((intervals[0] < intervals[1]) & (lengths > depth))
        word = pattern[starts[active] + depth]
        targets = np.concatenate((word, word + 1))
        low, high = np.tile(intervals[:, active], 2)
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_below = symbols[suffix_array[middle] + depth] < targets[pending]
            low[pending[is_below]] = middle[is_below] + 1
            high[pending[~is_below]] = middle[~is_below]
        intervals[:, active] = low.reshape(2, -1)
    return intervals
