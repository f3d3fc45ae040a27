"""Removal of duplicate and near-duplicate lines, using MinHash LSH over character shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    split,
    transform,
)

from postlytics.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_per_row,
    offsets_to_row_indices,
    mix64,
)
from postlytics.llm.documents import (
    digest,
    doc_key,
    doc_sort_key,
    join_doc_attributes,
    with_derived_columns,
)
from postlytics.llm.linking import BLOCK_BYTES, Linker, with_group_representative
from postlytics.llm.shingles import ShingleSets, exact_threshold, shingle_hashes
from postlytics.llm.texts import Texts
from postlytics.llm.workspace import Workspace


def remove_similar_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_chars: int = 5,
    bands: int = 20,
    band_rows: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping one per connected component of similar lines.

    Two lines are linked if their MinHash signatures match in at least one band and the exact
    Jaccard similarity of their character shingles is at least ``similarity``. The default bands
    give a candidate recall of 99.8% at 0.8 and 99.99% at 0.85. Identical lines are always linked.
    The first occurrence in the document with the smallest id (nulls last) is kept.

    Rewrites ``text`` and adds ``n_lines`` (before removal) and ``removed_lines`` (zero-based
    line numbers). Blank lines are kept, and a line shorter than a shingle matches only exact
    duplicates. A null text stays null and has no lines; a text with every line removed
    becomes empty. Rows with the same id and text count as one document.
    """
    minhash = MinHash(exact_threshold(similarity), shingle_chars, bands, band_rows)
    lines_df = (
        docs.select(doc_key().alias("doc"), "text")
        .select(
            "doc",
            posexplode(split(make_valid_utf8("text"), "\n")).alias("line", "text"),
        )
        .filter(col("text").rlike(r"\S"))
    )
    sort_key = doc_sort_key(col("doc"), "line").alias("place")
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        occurrences_df = workspace.table(
            lines_df.select(digest("text").alias("digest"), sort_key)
        )
        linker = Linker(
            lines_df, minhash, occurrences_df.count() * bands, workspace, block_bytes
        )
        duplicates_df = workspace.result(
            with_group_representative(occurrences_df, linker.components(), workspace)
            .filter(col("place") != col("first"))
            .groupBy(col("place.doc").alias("doc"))
            .agg(sort_array(collect_set("place.line")).alias("lines"))
        )
    annotated_df = join_doc_attributes(
        docs,
        duplicates_df,
        lambda attrs: {"removed_lines": coalesce(attrs["lines"], array())},
    )
    return with_derived_columns(
        annotated_df, split("text", "\n"), _build_deduplicated_columns
    )


def _build_deduplicated_columns(lines: Column) -> dict[str, Column]:
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), "removed_lines"
    )
    return {
        "text": array_join(transform(retained_indices, lambda idx: lines[idx]), "\n"),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
    }


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for Jaccard similarity of non-empty lines, with one bucket key per band."""

    threshold: Fraction
    shingle_chars: int
    bands: int
    band_rows: int

    def bucket_keys(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = shingle_hashes(*texts.characters(), self.shingle_chars)
        hashes = hashes.astype(np.uint32)
        permuted = np.empty_like(hashes)
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (
            mix64(np.arange(1, self.bands * self.band_rows + 1)).astype(np.uint32) | 1
        )
        signatures = np.empty((len(multipliers), len(texts)), np.uint32)
        for multiplier, min_hashes in zip(multipliers, signatures):
            np.multiply(hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, offsets[:-1], out=min_hashes)
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for min_hashes in signatures.reshape(self.band_rows, self.bands, -1):
            keys = keys * GOLDEN_RATIO_64 + min_hashes
        return np.tile(np.arange(len(texts)), self.bands), mix64(keys.ravel())

    def sets(self, texts: Texts) -> ShingleSets:
        shingles = shingle_hashes(*texts.characters(), self.shingle_chars)
        return ShingleSets(*distinct_per_row(*shingles))

    def candidates(
        self, sets: ShingleSets, block_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Pair each line with the equal-sized or larger ones in its block that pass the size filter."""
        block_prefix = offsets_to_row_indices(block_offsets) << 40
        sort_order = np.argsort(block_prefix + sets.sizes)
        sizes = sets.sizes[sort_order]
        max_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        ends = np.searchsorted(
            block_prefix + sizes, block_prefix + max_sizes, side="right"
        )
        for start, (row, end) in enumerate(
            zip(sort_order.tolist(), ends.tolist()), start=1
        ):
            if start < end:
                yield row, sort_order[start:end]
