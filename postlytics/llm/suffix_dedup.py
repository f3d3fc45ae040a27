"""Removal of all long repeated byte strings, using suffix arrays built by prefix-free parsing."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlytics.llm import prefix_free
from postlytics.llm.arrays import merge_spans, build_struct_array, find_row_indices
from postlytics.llm.batches import Columns, make_text_udf
from postlytics.llm.documents import join_doc_attributes, with_derived_columns
from postlytics.llm.passages import (
    MAX_VARIANTS,
    SPANS_SCHEMA,
    DuplicateSpanFinder,
    flatten_spans,
    merge_spans_per_row,
    passage_spans,
)
from postlytics.llm.suffixes import common_prefix_lengths, add_terminators
from postlytics.llm.texts import Texts

_SHARD_BYTES = 1 << 17


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first and any that overlap, both within and across
    documents. Matches are computed on the original input and never cross document boundaries.
    Candidate passages are sharded by content (see ``passages``). The resulting shards are highly
    repetitive, so prefix-free parsing builds their suffix arrays cheaply.

    Adds ``removed_spans`` (maximal half-open byte ranges) and ``kept_bytes``, which is binary
    because a span may end inside a multi-byte character. Ids are ignored and may be null. A
    duplicate row counts as another occurrence of its text. ``max_variants`` limits shard size
    and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    search_shard = partial(_find_duplicates_in_shard, min_bytes)
    finder = DuplicateSpanFinder(
        lambda texts: texts, min_bytes, search_shard, _SHARD_BYTES, max_variants
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, f"struct<removed_spans:{SPANS_SCHEMA},kept_bytes:binary>"
    )
    return with_derived_columns(
        join_doc_attributes(
            docs, finder.spans(docs), lambda attrs: {"removed_spans": attrs["spans"]}
        ),
        remove_spans_udf("text", "removed_spans"),
        lambda result: {name: result[name] for name in ("removed_spans", "kept_bytes")},
    )


def _find_duplicates_in_shard(
    min_bytes: int, shard: pa.RecordBatch, passages: Texts
) -> Columns:
    """Find spans where adjacent suffix array entries share a prefix of at least ``min_bytes``."""
    # One extra copy is enough to detect a duplicate, regardless of the actual copy count.
    duplicates = shard["text"].filter(shard["copies"].to_numpy() > 1)
    corpus = Texts.of(pa.concat_arrays([shard["text"], duplicates]))
    symbols, offsets = add_terminators(corpus.data, corpus.offsets)
    suffix_array = prefix_free.suffix_array(symbols, offsets)
    is_match = common_prefix_lengths(symbols, suffix_array) >= min_bytes
    starts = suffix_array[is_match | np.roll(is_match, -1)]
    starts = starts[starts < offsets[len(passages)]]
    starts, ends = merge_spans(starts, starts + min_bytes)
    rows = find_row_indices(offsets, starts)
    return passage_spans(shard, rows, starts - offsets[rows], ends - offsets[rows])


def _remove_spans(texts: Texts, spans: pa.Array) -> pa.Array:
    spans = merge_spans_per_row(spans, texts.offsets)
    _, starts, ends = flatten_spans(spans, texts.offsets)
    return build_struct_array(
        removed_spans=spans, kept_bytes=texts.without(starts, ends).to_arrow()
    )
