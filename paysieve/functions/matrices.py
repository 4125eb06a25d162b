"""Process batches of equal-length arrays as NumPy matrices to avoid per-cell overhead."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With hundreds of columns, a matrix of this many rows takes a few megabytes.
_ROWS_PER_MATRIX = 2048
# Counting needs only one byte per cell, and larger slices emit fewer partial counts.
_ROWS_PER_COUNT = 16_384
# Slice size for multi-pass operations, small enough to keep the matrix in the CPU cache.
CACHED_ROWS = 256
# Packed row layout: a cell count header, a one-byte code per cell, then the doubles that do not fit in a code.
# Non-negative integers below these three sentinel codes are stored directly as the code.
_LARGE, _NAN, _NULL = 253, 254, 255
_CODED_VALUES = np.append(np.arange(float(_LARGE)), [np.nan] * 3)
_HEADER = np.dtype("<u4")

# A batch of vectors in coordinate (COO) format: row indices, slot indices and values, plus a default value per slot.
Cells = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def iter_row_slices(n_rows: int, size: int = _ROWS_PER_MATRIX) -> Iterator[slice]:
    """Split a batch into slices of at most ``size`` rows, one per matrix."""
    return (slice(start, start + size) for start in range(0, n_rows, size))


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(_lengths_to_offsets(data.itemsize * lengths)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _get_data_buffer(rows: pa.BinaryArray) -> np.ndarray:
    _, offsets, data = rows.buffers()
    start, end = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset)[
        [0, -1]
    ].tolist()
    return np.frombuffer(data or b"", np.uint8, end - start, start)


def as_bytes(arrays: pa.Array) -> pa.Array:
    """Losslessly pack each array of doubles into a binary value, which the functions below accept in its place."""
    if len(arrays) > CACHED_ROWS:
        return pa.concat_arrays(
            [
                as_bytes(arrays[rows])
                for rows in iter_row_slices(len(arrays), CACHED_ROWS)
            ]
        )
    matrix = to_matrix(arrays)
    with np.errstate(invalid="ignore"):
        codes = matrix.astype(np.uint8)
    is_large = (codes.astype(np.float64).view(np.int64) != matrix.view(np.int64)) | (
        codes >= _LARGE
    )
    codes = (
        codes * ~is_large
        + np.uint8(_LARGE) * is_large
        + np.isnan(matrix)
        + _null_mask(arrays)
    )
    large_indices = np.flatnonzero(codes == _LARGE)
    n_rows, width = matrix.shape
    prefixes = np.hstack([np.full((n_rows, 1), width, _HEADER).view(np.uint8), codes])
    payloads = _to_binary_array(
        matrix.take(large_indices),
        np.diff(large_indices.searchsorted(width * np.arange(n_rows + 1))),
    )
    return pc.binary_join_element_wise(
        _to_binary_array(prefixes, np.full(n_rows, prefixes.shape[1])), payloads, b""
    )


def concat_packed_sql(left: str, n_left: int, right: str, n_right: int) -> str:
    """Return SQL that concatenates two arrays packed by ``as_bytes``. A null ``right`` contributes null cells."""
    header = np.array(n_left + n_right, _HEADER).tobytes().hex()
    start = _HEADER.itemsize + 1
    right = f"coalesce({right}, X'{header}{bytes([_NULL] * n_right).hex()}')"
    codes = (
        f"substring({left}, {start}, {n_left}), substring({right}, {start}, {n_right})"
    )
    large_values = (
        f"substring({left}, {start + n_left}), substring({right}, {start + n_right})"
    )
    return f"concat(X'{header}', {codes}, {large_values})"


def _read_codes(rows: pa.Array) -> np.ndarray:
    rows = rows.cast(pa.binary())
    prefix_size = (
        _HEADER.itemsize
        + _get_data_buffer(rows)[: _HEADER.itemsize].view(_HEADER).item()
    )
    return _get_data_buffer(pc.binary_slice(rows, 0, prefix_size)).reshape(
        len(rows), prefix_size
    )[:, _HEADER.itemsize :]


def _read_large_values(rows: pa.Array, width: int) -> np.ndarray:
    return _get_data_buffer(
        pc.binary_replace_slice(
            rows.cast(pa.binary()), 0, _HEADER.itemsize + width, b""
        )
    ).view(np.float64)


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert plain or packed arrays to a matrix with one row per array. Nulls become NaN."""
    if pa.types.is_nested(arrays.type):
        return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    codes = _read_codes(arrays)
    matrix = _CODED_VALUES[codes]
    matrix.put(
        np.flatnonzero(codes == _LARGE), _read_large_values(arrays, codes.shape[1])
    )
    return matrix


def _null_mask(arrays: pa.Array) -> np.ndarray:
    """Return a boolean matrix that marks the null cells."""
    if pa.types.is_nested(arrays.type):
        return (
            arrays.flatten()
            .is_null()
            .to_numpy(zero_copy_only=False)
            .reshape(len(arrays), -1)
        )
    return _read_codes(arrays) == _NULL


def take_cells(rows: pa.BinaryArray, positions: Sequence[int]) -> pa.ListArray:
    """Decode the cells at ``positions`` from rows packed by ``as_bytes``, returning one array per row."""
    codes = _read_codes(rows)
    positions = np.array(positions, np.intp)
    selected_codes = codes[:, positions].ravel()
    flat_indices = (codes.shape[1] * np.arange(len(rows))[:, None] + positions).ravel()
    cells = _CODED_VALUES[selected_codes]
    is_large = selected_codes == _LARGE
    ranks = np.flatnonzero(codes == _LARGE).searchsorted(flat_indices[is_large])
    cells[is_large] = _read_large_values(rows, codes.shape[1])[ranks]
    offsets = _lengths_to_offsets(np.full(len(rows), len(positions)))
    return pa.ListArray.from_arrays(
        offsets, pa.array(cells, mask=selected_codes == _NULL)
    )


def find_non_default_cells(
    rows: pa.BinaryArray, positions: Sequence[int], defaults: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find cells at ``positions`` that are not null, NaN or the position's default, in rows packed by ``as_bytes``.

    Return each cell's row index, index into ``positions``, and value. Most other cells are never decoded.
    """
    codes = _read_codes(rows)
    width = codes.shape[1]
    position_indices = np.full(width, -1)
    default_codes = np.full(width, _NULL, np.uint8)
    position_indices[positions] = range(len(positions))
    default_codes[positions] = np.where(
        np.isin(defaults, _CODED_VALUES), defaults, _NULL
    )
    row_indices, col_indices = np.divmod(
        np.flatnonzero((codes != default_codes) & (codes <= _LARGE)), width
    )
    selected_codes = codes[row_indices, col_indices]
    position_indices = position_indices[col_indices]
    values = _CODED_VALUES[selected_codes]
    values[selected_codes == _LARGE] = _read_large_values(rows, width)
    keep_mask = (position_indices >= 0) & (
        values != np.append(defaults, np.nan)[position_indices]
    )
    return row_indices[keep_mask], position_indices[keep_mask], values[keep_mask]


def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield counts ``n`` by ``position`` and ``value`` per slice of an array column. Null and NaN are distinct."""
    for arrays in (
        batch.column(0)[rows]
        for batch in batches
        for rows in iter_row_slices(len(batch), _ROWS_PER_COUNT)
    ):
        if pa.types.is_nested(arrays.type):
            arrays = as_bytes(arrays)
        codes = _read_codes(arrays)
        width = codes.shape[1]
        n_codes = len(_CODED_VALUES)
        counts = np.zeros((width, n_codes), np.int64)
        for rows in iter_row_slices(len(codes), CACHED_ROWS):
            np.add.at(
                counts.ravel(), (codes[rows] + n_codes * np.arange(width)).ravel(), 1
            )
        n_large, counts[:, _LARGE] = counts[:, _LARGE].copy(), 0
        positions, seen_codes = counts.nonzero()
        yield _build_counts_batch(
            positions,
            pa.array(_CODED_VALUES[seen_codes], mask=seen_codes == _NULL),
            counts[positions, seen_codes],
        )

        positions = (np.flatnonzero(codes == _LARGE) % max(width, 1)).astype(
            np.min_scalar_type(width)
        )
        values = _read_large_values(arrays, width)[positions.argsort(kind="stable")]
        for column in np.split(values, n_large[n_large > 0].cumsum()):
            column.sort()
        positions = np.arange(width).repeat(n_large)
        is_run_start = np.ones(len(values), bool)
        is_run_start[1:] = (values[1:] != values[:-1]) | (
            positions[1:] != positions[:-1]
        )
        starts = np.flatnonzero(is_run_start)
        yield _build_counts_batch(
            positions[starts],
            pa.array(values[starts]),
            np.diff(starts, append=len(values)),
        )


def _build_counts_batch(
    positions: np.ndarray, values: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"position": positions.astype(np.int32), "value": values, "n": counts}
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, lengths.cumsum()).astype(np.int32)


def vector_cells(vectors: pa.StructArray) -> Cells:
    """Return the stored cells of dense or sparse MLlib vectors. All other cells default to zero."""
    slots = vectors.field("indices")
    values = vectors.field("values")
    width = vectors.field("size")[0].as_py() or len(values[0])
    slots = (
        (slots.fill_null(list(range(width))) if slots.null_count else slots)
        .flatten()
        .to_numpy()
    )
    row_indices = np.arange(len(vectors)).repeat(values.value_lengths().to_numpy())
    return row_indices, slots, values.flatten().to_numpy(), np.zeros(width)


def to_ml_vectors(slots: np.ndarray, values: np.ndarray, width: int) -> pa.StructArray:
    """Convert rows of ascending slots and their values to MLlib vectors, each dense or sparse, whichever is smaller."""
    is_nonzero = values != 0
    slots = slots[is_nonzero]
    values = values[is_nonzero]
    nnz = is_nonzero.sum(axis=1)
    # Compare the sparse and dense sizes in bytes, using MLlib's estimates.
    is_dense = 12 * nnz + 28 >= 8 * width + 12
    offsets = _lengths_to_offsets(np.where(is_dense, width, nnz))
    if is_dense.any():
        in_dense_row = is_dense.repeat(nnz)
        expanded_values = np.zeros(offsets[-1])
        expanded_values[~is_dense.repeat(np.diff(offsets))] = values[~in_dense_row]
        expanded_values[(offsets[:-1].repeat(nnz) + slots)[in_dense_row]] = values[
            in_dense_row
        ]
        slots = slots[~in_dense_row]
        values = expanded_values
    return pa.StructArray.from_arrays(
        [
            pa.array(is_dense.astype(np.int8)),
            pa.array(np.full(len(is_dense), width, np.int32), mask=is_dense),
            pa.ListArray.from_arrays(
                _lengths_to_offsets(nnz * ~is_dense),
                slots.astype(np.int32),
                mask=pa.array(is_dense),
            ),
            pa.ListArray.from_arrays(offsets, values),
        ],
        ["type", "size", "indices", "values"],
    )
