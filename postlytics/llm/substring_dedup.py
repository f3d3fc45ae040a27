"""Cross-document deduplication of long word sequences, using one FM-index per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlytics.llm.arrays import (
    factorize,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
    find_row_indices,
)
from postlytics.llm.batches import Columns, make_text_udf
from postlytics.llm.documents import join_doc_attributes, with_derived_columns
from postlytics.llm.fm_index import FMIndex
from postlytics.llm.passages import (
    MAX_VARIANTS,
    SPANS_SCHEMA,
    DuplicateSpanFinder,
    flatten_spans,
    merge_spans_per_row,
    passage_spans,
)
from postlytics.llm.suffixes import add_terminators
from postlytics.llm.texts import Texts

_SHARD_BYTES = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every ``min_words``-word sequence that also occurs in a document with a smaller id.

    Words are split on whitespace and compared verbatim, and matches are computed on the original
    input. Candidate passages are sharded by content (see ``passages``) and queried against
    their shard's FM-index to find matches of at least ``min_words`` words.

    Adds ``n_words``, ``removed_spans`` (maximal half-open ranges of word indices) and
    ``kept_text``, which omits those words and the whitespace between them. Duplicates within a
    document, or across rows with the same id, are kept. Documents with a null id are excluded
    from matching. ``max_variants`` limits shard size and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    search_shard = partial(_find_duplicates_in_shard, min_words)
    finder = DuplicateSpanFinder(
        Texts.words, min_words, search_shard, _SHARD_BYTES, max_variants
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, f"struct<n_words:long,spans:{SPANS_SCHEMA},kept:binary>"
    )
    return with_derived_columns(
        join_doc_attributes(
            docs,
            finder.spans(docs_with_id),
            lambda attrs: {"removed_spans": attrs["spans"]},
        ),
        remove_spans_udf("text", "removed_spans"),
        lambda result: {
            "n_words": result["n_words"],
            "removed_spans": result["spans"],
            "kept_text": result["kept"].cast("string"),
        },
    )


def _find_duplicates_in_shard(
    min_words: int, shard: pa.RecordBatch, passages: Texts
) -> Columns:
    words = passages.words()
    symbols, offsets = add_terminators(factorize(words.to_arrow()), words.offsets)
    first_doc = shard["first_doc"].to_numpy()
    index = FMIndex(symbols, offsets, first_doc)

    # Query each passage once for the first document containing it, and once for all later ones.
    multi_doc_rows = np.flatnonzero(shard["last_doc"].to_numpy() > first_doc)
    rows = np.concatenate((np.arange(len(shard)), multi_doc_rows))
    query_doc_ids = np.concatenate((first_doc, first_doc[multi_doc_rows] + 1))
    lengths = np.diff(words.offsets)[rows]
    query_symbols = symbols[concat_ranges(offsets[rows], lengths)]
    query_offsets = lengths_to_offsets(lengths)
    match_lengths = index.matching_statistics(
        query_symbols, query_offsets, query_doc_ids
    )

    hits = np.flatnonzero(match_lengths >= min_words)
    starts = hits + find_row_indices(query_offsets, hits)
    padded_offsets = query_offsets + np.arange(len(query_offsets))
    starts, ends = merge_spans(starts, starts + match_lengths[hits])
    query_idx = find_row_indices(padded_offsets, starts)
    local_starts = starts - padded_offsets[query_idx]
    local_ends = ends - padded_offsets[query_idx]
    return passage_spans(
        shard, rows[query_idx], local_starts, local_ends, query_doc_ids[query_idx]
    )


def _remove_spans(texts: Texts, spans: pa.Array) -> pa.Array:
    words = texts.words()
    spans = merge_spans_per_row(spans, words.offsets)
    _, starts, ends = flatten_spans(spans, words.offsets)
    deduped = texts.without(words.starts[starts], words.ends[ends - 1])
    return build_struct_array(
        n_words=np.diff(words.offsets), spans=spans, kept=deduped.to_arrow()
    )
