"""Find similar text pairs from bucket keys, verify them and compute connected components.

1. Generate bucket keys for each text. Nearly all keys belong to a single text and are filtered
   out by shuffling packed arrays, at a cost of 16 bytes per key.
2. Merge buckets with the same minimum text hash into a *cell*. Two near duplicates share dozens
   of buckets but only one or two cells, so their text is shuffled only once or twice.
3. Split cells into *blocks* of bounded size and verify each block's pairs within one task.
4. In multi-block cells, compare texts outside the largest component against every other block.
   No edge is lost, and the cost stays linear for a very large cluster of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from postlytics.llm.arrays import (
    factorize,
    offsets_to_row_indices,
    run_offsets,
    run_starts,
)
from postlytics.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_shards,
    iter_text_chunks,
)
from postlytics.llm.components import find_connected_components
from postlytics.llm.documents import broadcast_if_small, digest
from postlytics.llm.shingles import ShingleSets
from postlytics.llm.texts import Texts
from postlytics.llm.workspace import Workspace
from postlytics.operators.skew import add_salt, join_salted, collect_salts

BLOCK_BYTES = 2 << 20
_MIN_TEXT_BYTES = 4 << 10
_KEYS_PER_SLOT = 1 << 16
_KEYS_PER_BATCH = 1 << 20
_KEY_CHUNK_BYTES = 1 << 17


class Similarity(Protocol):
    """A Jaccard similarity measure and its candidate generation strategy."""

    threshold: Fraction

    def bucket_keys(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and 64-bit bucket keys. Texts that share a key are compared."""

    def sets(self, texts: Texts) -> ShingleSets:
        """Return the shingle sets used to compute exact Jaccard similarity."""

    def candidates(
        self, shingle_sets: ShingleSets, block_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a row index and the candidate rows in its block to verify it against."""


class Linker:
    """Link similar texts by grouping distinct ``text`` values that share a bucket into cells.

    ``keys`` is the estimated number of bucket keys, used to size the key shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        similarity: Similarity,
        keys: int,
        workspace: Workspace,
        block_bytes: int = BLOCK_BYTES,
    ):
        self._similarity = similarity
        self._work = workspace
        self._block_bytes = block_bytes
        # A hash collision only causes two texts to be compared with each other's candidates.
        text_hash = xxhash64("text").alias("handle")
        df = df.select("text", text_hash)
        cells = _assign_cells(df, similarity, keys // _KEYS_PER_SLOT + 1, workspace)
        self._texts = workspace.table(
            df.join(broadcast_if_small(cells.select("handle")), "handle", "left_semi")
            .select("text")
            .distinct()
            .select(
                "text",
                text_hash,
                digest("text").alias("digest"),
                greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("weight"),
                monotonically_increasing_id().alias("node"),
            )
        )
        self._seats = workspace.table(
            cells.join(self._texts, "handle").select("cell", "node", "weight")
        )
        block_counts = self._seats.groupBy("cell").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        self._crowded = workspace.table(block_counts.filter("blocks > 1"))

    def components(self) -> DataFrame:
        """Return ``(digest, component)`` for each distinct text with at least one candidate."""
        roots = find_connected_components(
            self._verify(self._random_blocks()), self._work
        )
        if (remaining_blocks := self._leftover_blocks(roots)) is not None:
            roots = find_connected_components(
                roots.union(self._verify(remaining_blocks)), self._work
            )
        return self._work.table(
            self._texts.join(roots, "node", "left").select(
                "digest", coalesce("root", "node").alias("component")
            )
        )

    def links(self) -> DataFrame:
        """Return each verified pair of distinct texts once, as ``(digest, other_digest)``."""
        num_blocks = coalesce("blocks", lit(1))
        cell_members = self._seats.join(self._crowded, "cell", "left").withColumn(
            "root", col("node")
        )
        block_pairs = _replicate_to_block_pairs(
            cell_members, pmod(xxhash64("node"), num_blocks), num_blocks
        )
        edges = self._work.table(self._verify(block_pairs, spanning=False).distinct())
        digests = self._texts.select("node", "digest")
        other_digests = digests.toDF("other", "other_digest")
        return (
            edges.join(digests, "node")
            .join(other_digests, "other")
            .select("digest", "other_digest")
        )

    def _blocks(self, size_bytes: Column) -> Column:
        return ceil(size_bytes / self._block_bytes)

    def _random_blocks(self) -> DataFrame:
        """Hash oversized cells into blocks twice, so the second split connects the first's blocks."""
        salted_block_ids = [
            xxhash64("cell", lit(salt), pmod(xxhash64("node", lit(salt)), "blocks"))
            for salt in range(2)
        ]
        block_ids = when(col("blocks").isNull(), array("cell")).otherwise(
            array(*salted_block_ids)
        )
        return self._seats.join(self._crowded, "cell", "left").select(
            explode(block_ids).alias("block"), "node", col("node").alias("root")
        )

    def _leftover_blocks(self, roots: DataFrame) -> DataFrame | None:
        """Pair the blocks outside each oversized cell's largest component with all its blocks."""
        if self._crowded.isEmpty():
            return None
        cell_members = self._work.table(
            self._seats.join(self._crowded, "cell", "left_semi")
            .join(roots, "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        multi_component_cells = self._work.table(
            cell_members.groupBy("cell", "root")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("cell")
            .agg(
                F.max(struct("weight", "root"))["root"].alias("main"),
                self._blocks(F.max("weight")).alias("inner"),
                self._blocks(F.sum("weight") - F.max("weight")).alias("outer"),
            )
            .filter(col("outer") > 0)
        )
        if multi_component_cells.isEmpty():
            return None
        num_inner = col("inner")
        num_outer = col("outer")
        node_hash = xxhash64("node")
        in_main = col("root") == col("main")
        block_index = when(in_main, num_outer + pmod(node_hash, num_inner)).otherwise(
            pmod(node_hash, num_outer)
        )
        num_paired_blocks = when(in_main, num_outer).otherwise(num_outer + num_inner)
        return _replicate_to_block_pairs(
            cell_members.join(multi_component_cells, "cell"),
            block_index,
            num_paired_blocks,
        )

    def _verify(self, blocks: DataFrame, spanning: bool = True) -> DataFrame:
        block_texts = blocks.join(self._texts.select("node", "text"), "node")
        verify_fn = partial(_verify_blocks, self._similarity, spanning)
        return map_shards(block_texts, "block", verify_fn, "node long, other long")


def with_group_representative(
    positions: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Map ``(digest, place)`` to ``(place, first)``, where ``first`` is the group's minimum place.

    A group is a connected component or a set of exact duplicates. Single-row groups are dropped.
    """
    group_key = coalesce(unhex(F.hex("component")), "digest").alias("group")
    grouped = workspace.table(
        positions.join(components, "digest", "left").select(group_key, "place")
    )
    salted = add_salt(grouped, "place")
    representatives = (
        salted.groupBy("group")
        .agg(
            F.min("place").alias("first"), count("*").alias("members"), collect_salts()
        )
        .filter("members > 1")
    )
    return join_salted(salted, representatives, ["group"]).select("place", "first")


def _replicate_to_block_pairs(
    cell_members: DataFrame, block_index: Column, num_paired_blocks: Column
) -> DataFrame:
    """Replicate each row to pair its block with blocks 0 to ``num_paired_blocks - 1``."""
    replicated = cell_members.withColumn(
        "partner", explode(sequence(lit(0).cast("long"), num_paired_blocks - 1))
    )
    pair_id = xxhash64(
        "cell", least(block_index, "partner"), greatest(block_index, "partner")
    )
    return replicated.select(pair_id.alias("block"), "node", "root")


def _assign_cells(
    df: DataFrame, similarity: Similarity, slots: int, workspace: Workspace
) -> DataFrame:
    """Return ``(cell, handle)`` such that any two texts with a common key share a cell."""
    packed_keys = map_batches(
        df, partial(_iter_key_batches, similarity, slots), "slot long, text binary"
    )
    shared_keys = workspace.table(
        map_shards(packed_keys, "slot", _find_shared_keys, "key long, handle long")
    )
    cell_by_key = workspace.table(
        shared_keys.groupBy("key").agg(F.min("handle").alias("cell"))
    )
    return workspace.table(
        shared_keys.join(cell_by_key, "key").select("cell", "handle").distinct()
    )


def _iter_key_batches(
    similarity: Similarity, slots: int, batches: Batches
) -> Iterator[Columns]:
    entries, num_keys = [], 0
    for batch, texts in iter_text_chunks(batches, _KEY_CHUNK_BYTES):
        row_indices, keys = similarity.bucket_keys(texts)
        entries.append(
            np.column_stack(
                (keys.view(np.int64), batch["handle"].to_numpy()[row_indices])
            )
        )
        num_keys += len(keys)
        if num_keys >= _KEYS_PER_BATCH:
            yield _pack_by_slot(np.concatenate(entries), slots)
            entries, num_keys = [], 0
    if num_keys:
        yield _pack_by_slot(np.concatenate(entries), slots)


def _pack_by_slot(entries: np.ndarray, slots: int) -> Columns:
    """Partition ``(key, handle)`` entries by key and pack them into one binary value per slot.

    Two entries are enough to show that a key is shared. Additional entries are partitioned by
    handle into negative slots, so a hot key does not skew its own slot.
    """
    entries = _sorted_distinct(entries)
    keys, text_hashes = entries.T
    is_overflow = np.zeros(len(keys), bool)
    is_overflow[2:] = keys[2:] == keys[:-2]
    slot_ids = np.where(is_overflow, -1 - text_hashes % slots, keys % slots)
    order = np.argsort(slot_ids)
    offsets = run_offsets(slot_ids[order])
    packed_entries = Texts(
        entries[order].view(np.uint8).ravel(), offsets * entries[0].nbytes
    )
    return {"slot": slot_ids[order[offsets[:-1]]], "text": packed_entries.to_arrow()}


def _find_shared_keys(batch: pa.RecordBatch, parcels: Texts) -> Columns:
    slot_ids = batch["slot"].to_numpy()
    shared_entries = []
    for start, end in pairwise(run_offsets(slot_ids)):
        entries = _sorted_distinct(
            parcels.part(start, end).data.view(np.int64).reshape(-1, 2)
        )
        key_counts = np.diff(run_offsets(entries[:, 0]))
        shared_entries.append(
            entries
            if slot_ids[start] < 0
            else entries[np.repeat(key_counts > 1, key_counts)]
        )
    keys, text_hashes = np.concatenate(shared_entries).T
    return {"key": keys, "handle": text_hashes}


def _sorted_distinct(entries: np.ndarray) -> np.ndarray:
    entries = entries[np.argsort(entries[:, 0])]
    key_counts = np.diff(run_offsets(entries[:, 0]))
    is_tied = np.repeat(key_counts > 1, key_counts)
    entries[is_tied] = entries[is_tied][np.lexsort(entries[is_tied].T[::-1])]
    return entries[run_starts(*entries.T)]


def _verify_blocks(
    similarity: Similarity, spanning: bool, batch: pa.RecordBatch, texts: Texts
) -> Columns:
    """Verify candidates by exact Jaccard similarity. ``spanning`` skips already connected pairs."""
    shingle_sets = similarity.sets(texts)
    threshold = similarity.threshold
    block_offsets = run_offsets(batch["block"].to_numpy())
    block_indices = offsets_to_row_indices(block_offsets)
    labels = factorize(block_indices * len(batch) + factorize(batch["root"]))
    label_map = np.arange(len(batch))
    edges = [np.empty((2, 0), np.int64)]
    for row, candidates in similarity.candidates(shingle_sets, block_offsets):
        candidates = candidates[labels[candidates] != labels[row]]
        if not len(candidates):
            continue
        intersection = shingle_sets.overlaps(row, candidates)
        union = shingle_sets.sizes[row] + shingle_sets.sizes[candidates] - intersection
        candidates = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if spanning and len(candidates):
            merged_labels, first_indices = np.unique(
                labels[candidates], return_index=True
            )
            candidates = candidates[first_indices]
            label_map[merged_labels] = labels[row]
            block_slice = slice(
                block_offsets[block_indices[row]], block_offsets[block_indices[row] + 1]
            )
            labels[block_slice] = label_map[labels[block_slice]]
        edges.append(np.array([np.full_like(candidates, row), candidates]))
    nodes = batch["node"].to_numpy()[np.concatenate(edges, axis=1)]
    return {"node": nodes.max(axis=0), "other": nodes.min(axis=0)}
