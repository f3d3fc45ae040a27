"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Shingles are hash-partitioned into groups. Similar sets differ in few shingles, so some of their
groups are identical, and group contents serve as bucket keys for sharding. Within each shard, an
R-tree over per-group counts prunes pairs with too little overlap, and the rest are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, coalesce, col, zeroifnull

from postlytics.llm.arrays import (
    distinct_per_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from postlytics.llm.batches import sum_over_texts, make_text_udf
from postlytics.llm.count_tree import CountTree, count_vectors
from postlytics.llm.documents import (
    digest,
    doc_key,
    doc_sort_key,
    unused_column_name,
    join_doc_attributes,
)
from postlytics.llm.linking import BLOCK_BYTES, Linker, with_group_representative
from postlytics.llm.shingles import ShingleSets, exact_threshold, shingle_hashes
from postlytics.llm.texts import Texts
from postlytics.llm.workspace import Workspace

_COUNTER_BITS = 20
_MIN_GROUP_BITS = 6


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word shingle sets meet the given Jaccard similarity threshold.

    Words are runs of non-space characters with ASCII letters lowercased, and shingles are
    compared by 64-bit hashes. A text shorter than ``shingle_words`` forms a single shingle.
    Null and blank texts are never linked, even to their duplicates. ``groups`` is the
    dimension of the count vectors; neither it nor ``block_bytes`` affects results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    groups: int = 256
    block_bytes: int = BLOCK_BYTES

    def components(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        ``component_id`` is null only if every id in the component is null. Different texts with
        the same id are treated as separate documents.
        """
        shingle_count_udf = make_text_udf(
            partial(_shingle_set_sizes, self.shingle_words), "long"
        )
        return join_doc_attributes(
            docs.withColumn("n_shingles", shingle_count_udf("text")),
            self._first_documents(docs),
            lambda attrs: {
                "component_id": coalesce(attrs["first"]["doc_id"], "doc_id")
            },
        )

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component and drop duplicate rows."""
        key_col = unused_column_name(docs, "_doc")
        duplicates_df = self._first_documents(docs).select(col("doc").alias(key_col))
        representatives_df = docs.withColumn(key_col, doc_key()).join(
            duplicates_df, key_col, "left_anti"
        )
        return representatives_df.dropDuplicates([key_col]).drop(key_col)

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all links as ``(doc_id, other_id)``, using the smallest id for identical texts.

        Links grow quadratically with near-duplicate cluster size; ``components`` avoids that cost.
        """
        with Workspace(docs.sparkSession, "jaccard-links") as workspace:
            min_ids_df = workspace.table(
                docs.groupBy(digest("text").alias("digest")).agg(
                    F.min("doc_id").alias("one")
                )
            )
            links_df = self._linker(docs, workspace).links().join(min_ids_df, "digest")
            links_df = links_df.join(
                min_ids_df.toDF("other_digest", "other"), "other_digest"
            )
            id_pair = array_sort(array("one", "other"))
            return workspace.result(
                links_df.select(
                    id_pair[0].alias("doc_id"), id_pair[1].alias("other_id")
                )
            )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Add ``n_links``, the number of other rows linked to each row. As costly as ``links``."""
        occurrences_df = _filter_non_blank(docs).select(
            doc_key().alias("doc"), digest("text").alias("digest")
        )
        with Workspace(docs.sparkSession, "jaccard-links") as workspace:
            occurrences_df = workspace.table(occurrences_df)
            digest_counts_df = workspace.table(occurrences_df.groupBy("digest").count())
            links_df = workspace.table(self._linker(docs, workspace).links())
            symmetric_links_df = links_df.union(
                links_df.select("other_digest", "digest")
            )
            totals_df = workspace.table(
                symmetric_links_df.join(
                    digest_counts_df.toDF("other_digest", "count"), "other_digest"
                )
                .select("digest", "count")
                .union(digest_counts_df.selectExpr("digest", "count - 1"))
                .groupBy("digest")
                .agg(F.sum("count").alias("links"))
            )
            counts_df = workspace.result(
                occurrences_df.join(totals_df, "digest")
                .select("doc", "links")
                .distinct()
            )
        return join_doc_attributes(
            docs, counts_df, lambda attrs: {"n_links": zeroifnull(attrs["links"])}
        )

    def _first_documents(self, docs: DataFrame) -> DataFrame:
        """Map non-representative documents to their component's representative: ``(doc, first)``."""
        occurrences_df = _filter_non_blank(docs).select(
            digest("text").alias("digest"), doc_sort_key(doc_key()).alias("place")
        )
        with Workspace(docs.sparkSession, "jaccard-join") as workspace:
            grouped_df = with_group_representative(
                occurrences_df, self._linker(docs, workspace).components(), workspace
            )
            duplicates_df = grouped_df.filter(col("place") != col("first"))
            return workspace.result(
                duplicates_df.select(
                    "place.doc", col("first.doc").alias("first")
                ).distinct()
            )

    def _linker(self, docs: DataFrame, workspace: Workspace) -> Linker:
        threshold = exact_threshold(self.similarity)
        width = self.shingle_words
        count_fn = partial(_count_shingles, width)
        counts = sum_over_texts(docs.select("text"), count_fn, (1 << _COUNTER_BITS,))
        noise_floor = np.median(counts)
        is_common = counts > noise_floor + 4 * np.sqrt(noise_floor) + 1
        similarity = _WordJaccard(threshold, width, self.groups, is_common)
        estimated_keys = int(counts.sum() * (1 / threshold - 1)) + docs.count()
        return Linker(docs, similarity, estimated_keys, workspace, self.block_bytes)


def _filter_non_blank(docs: DataFrame) -> DataFrame:
    return docs.filter(col("text").rlike(r"\S"))


def _hash_distinct_shingles(width: int, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with their offsets."""
    words = texts.lowered().words()
    return distinct_per_row(*shingle_hashes(words.symbols(), words.offsets, width))


def _shingle_set_sizes(width: int, texts: Texts) -> pa.Array:
    return pa.array(np.diff(_hash_distinct_shingles(width, texts)[1]))


def _count_shingles(
    width: int, total: np.ndarray, _: pa.RecordBatch, texts: Texts
) -> None:
    np.add.at(
        total, _hash_to_counter_index(_hash_distinct_shingles(width, texts)[0]), 1.0
    )


def _hash_to_counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


@dataclass(frozen=True)
class _WordJaccard:
    """Generates bucket keys and candidate pairs for Jaccard similarity over word shingles.

    ``common`` is a fixed-size mask of the hashed shingle counters with unusually high counts.
    It does not affect the links, but keeps boilerplate-only groups from becoming bucket keys.
    """

    threshold: Fraction
    width: int
    groups: int
    common: np.ndarray

    def bucket_keys(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and bucket keys for each text's most selective groups.

        Prefix filtering keeps one more group than a similar text can differ in. The group count
        grows with set size, and each pair is matched using the smaller set's group count.
        """
        hashes, offsets = _hash_distinct_shingles(self.width, texts)
        sizes, (numerator, denominator) = (
            np.diff(offsets),
            self.threshold.as_integer_ratio(),
        )
        max_bits = self._group_bits(sizes)
        min_bits = self._group_bits(-(-sizes * numerator // denominator))
        n_variants = np.where(sizes > 0, max_bits - min_bits + 1, 0)
        rows = np.repeat(np.arange(len(texts)), n_variants)
        bits = concat_ranges(min_bits, n_variants)
        sizes = sizes[rows]
        keys, offsets = self._group_keys(
            hashes[concat_ranges(offsets[rows], sizes)], sizes, 1 << bits
        )
        prefix_lengths = np.minimum(
            sizes * (denominator - numerator) // numerator + 1, np.diff(offsets)
        )
        return (
            np.repeat(rows, prefix_lengths),
            keys[concat_ranges(offsets[:-1], prefix_lengths)],
        )

    def _group_bits(self, sizes: np.ndarray) -> np.ndarray:
        """Return log2 of each set's group count, chosen to exceed any similar set's key count."""
        max_keys = sizes * float((1 - self.threshold) / self.threshold**2) + 1
        return np.maximum(np.frexp(1.25 * max_keys)[1], _MIN_GROUP_BITS).astype(
            np.int64
        )

    def _group_keys(
        self, hashes: np.ndarray, sizes: np.ndarray, n_groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each group and sort each set's groups by weight, favouring uncommon shingles."""
        offsets = lengths_to_offsets(n_groups)
        local_group_idx = hashes.view(np.int64) & np.repeat(n_groups - 1, sizes)
        group_idx = np.repeat(offsets[:-1], sizes) + local_group_idx
        group_hashes = concat_ranges(n_groups, n_groups).astype(np.uint64)
        np.add.at(group_hashes, group_idx, hashes)
        weights = np.bincount(
            group_idx,
            np.where(self.common[_hash_to_counter_index(hashes)], 1, 16),
            len(group_hashes),
        )
        top_byte = (255 - np.minimum(weights, 255)).astype(np.uint64) << np.uint64(56)
        return distinct_per_row(top_byte | mix64(group_hashes) >> np.uint64(8), offsets)

    def sets(self, texts: Texts) -> ShingleSets:
        return ShingleSets(*_hash_distinct_shingles(self.width, texts))

    def candidates(
        self, sets: ShingleSets, block_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        tree = CountTree(
            count_vectors(sets.hashes, sets.offsets, self.groups),
            offsets_to_row_indices(block_offsets),
        )
        for left, right in tree.self_join(self.threshold):
            for start, end in pairwise(run_offsets(left).tolist()):
                yield left[start], right[start:end]
