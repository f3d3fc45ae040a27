"""Vectorised word and character operations on a flat byte buffer, without per-word objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlytics.llm.arrays import (
    GOLDEN_RATIO_64,
    spans_to_mask,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def byte_class(*byte_ranges: bytes) -> bytes:
    """Build a lookup table from single bytes such as ``b"#"`` and ranges such as ``b"a-z"``."""
    return bytes(any(r[0] <= byte <= r[-1] for r in byte_ranges) for byte in range(256))


NOT_SPACE = byte_class(b"\x00-\x08", b"\x0e-\x1f", b"\x21-\xff")
LOWER_ALPHANUMERIC = byte_class(b"0-9", b"a-z", b"\x80-\xff")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Texts:
    """A batch of texts in one byte array. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def part(self, start: int, end: int) -> Texts:
        offsets = self.offsets[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> Texts:
        """Lowercase ASCII letters only."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def translated(self, table: bytes) -> Texts:
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return self.translated(byte_table).data.view(bool)

    def symbols(self) -> np.ndarray:
        return self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy byte spans, which may overlap, into an Arrow array."""
        data = self.data.tobytes()
        return pa.array(
            [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove byte spans, which must be sorted, disjoint and each within a single text."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        remaining_data = self.data[~spans_to_mask(starts, ends, len(self.data))]
        return Texts(remaining_data, self.offsets - removed_before)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of valid UTF-8 texts, with their offsets."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(self.to_arrow().view(pa.large_string()))
        return code_points, lengths_to_offsets(lengths.to_numpy())

    def words(self, byte_table: bytes = NOT_SPACE) -> Words:
        """Tokenize each text into maximal runs of bytes that belong to a ``byte_class``."""
        in_word = np.concatenate(([False], self.marks(byte_table), [False]))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """The byte spans of all words; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def to_arrow(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.texts.data)
        )
        words_and_gaps = Texts(self.texts.data, boundaries).to_arrow()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Hashes are stable across batches."""
        data = np.concatenate((self.texts.data, np.zeros(8, np.uint8)))
        uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            n_remaining = ends - starts
            chunks = (
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            )
            return mix64(chunks + n_remaining.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_idx = concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]),
        )
        return hashes

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy non-empty word spans, including whitespace between words, into an Arrow array."""
        return self.texts.excerpts(self.starts[starts], self.ends[ends - 1])
