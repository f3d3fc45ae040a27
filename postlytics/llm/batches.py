"""Helpers for applying NumPy code to a DataFrame's text column in bounded chunks.

Chunks are sized by bytes rather than row count, so a task's memory is bounded by the chunk
size plus its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from postlytics.llm.arrays import lengths_to_offsets, chunk_row_ranges, run_offsets
from postlytics.llm.texts import Texts

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray | pa.Array]
BatchTransform = Callable[[pa.RecordBatch, Texts], Columns]

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 16
_SLICE_LENGTH = 1 << 13


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func(texts, *other_columns)`` in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start, end in chunk_row_ranges(
            _cumulative_row_bytes(columns[0]), chunk_bytes
        ):
            text, *other_columns = (column[start:end] for column in columns)
            results.append(func(Texts.of(text), *other_columns).cast(arrow_type))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(evaluate, return_type).asNondeterministic()


def iter_text_chunks(
    batches: Batches, chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    for batch in batches:
        for start, end in chunk_row_ranges(
            _cumulative_row_bytes(batch["text"]), chunk_bytes
        ):
            yield batch[start:end], Texts.of(batch["text"][start:end])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dictionaries of columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def convert(batches: Batches) -> Batches:
        for columns in func(batches):
            batch = pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            )
            if len(batch):
                yield batch.cast(arrow_schema)

    return df.mapInArrow(convert, schema)


def map_texts(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to zero or more output rows. Requires a ``text`` column."""

    def transform_chunks(batches: Batches) -> Iterator[Columns]:
        return (
            transform(batch, texts)
            for batch, texts in iter_text_chunks(batches, chunk_bytes)
        )

    return map_batches(df, transform_chunks, schema)


def map_shards(
    df: DataFrame,
    key: str,
    transform: BatchTransform,
    schema: str,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Repartition by ``key`` and apply ``transform`` to shards of about ``shard_bytes`` bytes.

    Each shard can hold many small groups. Rows with the same key are never split across
    shards, so the caller must ensure that no group is large.
    """

    def transform_shards(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            group_offsets = run_offsets(batch[key].to_numpy())
            shard_ranges = chunk_row_ranges(
                _cumulative_row_bytes(batch["text"])[group_offsets], shard_bytes
            )
            *complete, last = (
                batch[group_offsets[start] : group_offsets[end]]
                for start, end in shard_ranges
            )
            yield from (transform(shard, Texts.of(shard["text"])) for shard in complete)
            pending = [last]
        yield from (transform(shard, Texts.of(shard["text"])) for shard in pending)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), transform_shards, schema
    )


def sum_over_texts(
    df: DataFrame,
    update: Callable[[np.ndarray, pa.RecordBatch, Texts], None],
    shape: tuple[int, ...],
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Sum a fixed-shape array over all rows; ``update(total, batch, texts)`` adds to it in place.

    Each task computes a partial sum. These are reduced slice by slice across tasks, so the
    driver collects only the final total, regardless of the number of partitions.
    """
    length = int(np.prod(shape))

    def accumulate(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(length)
        for batch, texts in iter_text_chunks(batches, chunk_bytes):
            update(total.reshape(shape), batch, texts)
        for start in range(0, length, _SLICE_LENGTH):
            if (values := total[start : start + _SLICE_LENGTH]).any():
                yield {"start": [start], "numbers": [values.tobytes()]}

    def combine(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        values = sum(
            np.frombuffer(scalar.as_py())
            for batch in batches
            for scalar in batch["numbers"]
        )
        yield pa.record_batch(
            {"start": [key[0].as_py()], "numbers": [values.tobytes()]}
        )

    schema = "start long, numbers binary"
    slices_df = (
        map_batches(df, accumulate, schema)
        .groupBy("start")
        .applyInArrow(combine, schema)
    )
    total = np.zeros(length)
    for start, values in slices_df.collect():
        total[start : start + _SLICE_LENGTH] = np.frombuffer(values)
    return total.reshape(shape)


def _cumulative_row_bytes(text: pa.Array) -> np.ndarray:
    return lengths_to_offsets(
        pc.binary_length(text).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
