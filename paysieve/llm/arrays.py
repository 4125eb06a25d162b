"""Array helpers for executor code: run detection, ragged ranges, and conversion between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the first element of each run of equal values."""
    is_run_start = np.empty(len(values), bool)
    is_run_start[:1] = True
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs_from_mask(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = is_run_start.nonzero()[0]
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(is_run_start)
    return starts, ends - starts


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    return find_runs_from_mask(mark_run_starts(values))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    run_starts, run_lengths = find_runs_from_mask(is_new_span)
    return starts[run_starts], max_ends[run_starts + run_lengths - 1]


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the raw bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets (inverse of ``to_blobs``). Nulls are read as empty."""
    blobs = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def iter_slices_by_bytes(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[slice]:
    """Split a text column at row boundaries into consecutive slices of about ``max_bytes``."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts, _ = find_runs(byte_offsets // max_bytes)
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Requires a SparkSession, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from row tuples whose values are in schema order."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.table(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def iter_rows(table: pa.Table | pa.RecordBatch, *col_names: str) -> Iterator[tuple]:
    """Iterate over the rows as tuples of the given columns."""
    return zip(*(table[name].to_pylist() for name in col_names))
