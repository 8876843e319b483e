"""Convert vectors of doubles between Arrow columns and NumPy matrices, representing null as NaN.

A vector is encoded either as ``array<double>``, which Spark can operate on, or as raw bytes, which
are opaque to Spark. Bytes are copied in bulk while arrays are converted element by element, so the
binary encoding suits tables that only vectorized code reads. Between steps on the same worker, a
vector is a struct with one field per element, which avoids transposing between columns and rows.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from hazecast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def to_nullable_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, from_pandas=True)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, to_nullable_array(matrix.ravel()))


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix to an Arrow array with one binary value per row."""
    num_rows, width = matrix.shape
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, dtype="<f8"))
    return pa.Array.from_buffers(pa.binary(8 * width), num_rows, [None, buffer]).cast(
        pa.binary()
    )


def to_struct_array(columns: Iterable[np.ndarray]) -> pa.StructArray:
    """Build a struct array whose fields are zero-copy views of ``columns``."""
    fields = list(map(pa.array, columns))
    return pa.StructArray.from_arrays(fields, list(map(str, range(len(fields)))))


def to_columns(column: pa.Array, width: int) -> Sequence[np.ndarray]:
    """Split a vector column into one array per dimension. A double column yields one array."""
    if pa.types.is_struct(column.type):
        return [field.to_numpy() for field in column.flatten()]
    if pa.types.is_floating(column.type):
        return [column.to_numpy(zero_copy_only=False)]
    return to_matrix(column, width).T.copy()


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert a struct, binary or list column to a matrix, padding short lists with NaN."""
    if not len(column):
        return np.empty((0, width))
    if pa.types.is_struct(column.type):
        return np.array(to_columns(column, width)).T
    if not pa.types.is_list(column.type):
        binary_rows = column.cast(pa.binary(8 * width))
        values = np.frombuffer(
            binary_rows.buffers()[1],
            "<f8",
            len(binary_rows) * width,
            binary_rows.offset * 8 * width,
        )
        return values.reshape(-1, width)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(column) * width:
        return values.reshape(-1, width)
    matrix = np.full((len(column), width), np.nan)
    matrix[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = values
    return matrix
