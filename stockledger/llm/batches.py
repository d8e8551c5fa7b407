"""Helpers for applying NumPy and Arrow functions to a text column in size-bounded batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BLOCK_BYTES = 1 << 20
_OBJECT_OVERHEAD_BYTES = 256


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    return_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to a text column and return the ``keep`` columns followed by its output.

    ``func`` receives complete texts in batches of about ``block_bytes``, with nulls replaced by
    empty strings. It returns one sequence of values per column in the DDL string ``return_ddl``.
    No other columns are read, and there is no shuffle.
    """
    return_schema = StructType.fromDDL(return_ddl)
    schema = StructType([*df.select(*keep).schema, *return_schema])
    dtypes = to_arrow_schema(return_schema).types
    text_index = len(keep)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, text_index, block_bytes):
            results = func(batch.column(text_index))
            derived = [
                _as_array(col, dtype)
                for col, dtype in zip(results, dtypes, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[:text_index], *derived], names=schema.names
            )

    text_col = coalesce(column, lit("")).alias("mapped_text")
    return df.select(*keep, text_col).mapInArrow(map_batches, schema)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: int | str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches to ``block_bytes`` of ``column`` data, exceeding it by at most one row."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        ends = np.cumsum(byte_lengths(batch.column(column)) + 1)
        start = consumed_bytes = 0
        while start < len(ends):
            stop = min(
                int(np.searchsorted(ends, consumed_bytes + remaining_bytes)) + 1,
                len(ends),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= ends[stop - 1] - consumed_bytes
            start, consumed_bytes = stop, ends[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def chunk_by_bytes(
    items: Iterable, sizeof: Callable[..., int], block_bytes: int
) -> Iterator[list]:
    """Group items into chunks of about ``block_bytes``, including per-object overhead."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += sizeof(item) + _OBJECT_OVERHEAD_BYTES
        if chunk_bytes >= block_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the byte length of each string. The array must not contain nulls."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def flat_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of a string array's concatenated bytes."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_values(table: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(table[column]).to_numpy()


def list_parent_indices(table: pa.Table, column: str) -> np.ndarray:
    """Return the parent row index of each element of :func:`list_values`."""
    return np.repeat(
        np.arange(len(table)), pc.list_value_length(table[column]).to_numpy()
    )


def _as_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
