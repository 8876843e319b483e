"""Ragged arrays: variable-length rows in one flat buffer, for vectorized NumPy batch operations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Maximum number of incidence matrix cells that ``Ragged.overlaps`` holds in memory at once.
_MAX_CHUNK_CELLS = 1 << 22


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> "Ragged":
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            sizes_to_offsets(list(map(len, rows))),
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Convert an Arrow list array; null lists become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type | str = np.uint8) -> "Ragged":
        """View the bytes of an Arrow string or binary array as ``dtype``; nulls are empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.starts.astype(np.int32), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        offsets = (self.starts * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.starts[row] : self.starts[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.starts.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.starts[:-1][self.sizes > 0]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.starts)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.starts))

    def take(self, row_ids: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        sizes = self.starts[row_ids + 1] - self.starts[row_ids]
        offsets = sizes_to_offsets(sizes)
        indices = np.repeat(self.starts[row_ids] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        return Ragged(self.values[indices], offsets)

    def head(self, counts: np.ndarray) -> "Ragged":
        """Return the first ``counts[i]`` values of each row ``i``."""
        ends = np.repeat(self.starts[:-1] + counts, self.sizes)
        return self.where(np.arange(len(self.values)) < ends)

    def sorted(self) -> "Ragged":
        result = self.with_values(self.values.copy())
        for row in result:
            row.sort()
        return result

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, with their per-row counts."""
        sorted_rows = self.sorted()
        is_run_start = run_start_mask(sorted_rows.values)
        is_run_start[self.firsts] = True
        return sorted_rows.where(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes between rows.

        Rows must not contain duplicates. Only the off-diagonal entries are meaningful.
        """
        order = np.argsort(self.values)
        is_run_start = run_start_mask(self.values[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        row_ids = self.owners[order[is_shared]]
        col_ids = np.cumsum(is_run_start[is_shared]) - 1
        counts = np.zeros((len(self), len(self)), np.int64)
        chunk_width = _MAX_CHUNK_CELLS // max(len(self), 1)
        for col_offset in range(0, col_ids.max(initial=-1) + 1, chunk_width):
            start, end = np.searchsorted(
                col_ids, [col_offset, col_offset + chunk_width]
            )
            incidence = np.zeros(
                (len(self), col_ids[end - 1] - col_offset + 1), np.float32
            )
            incidence[row_ids[start:end], col_ids[start:end] - col_offset] = 1
            counts += (incidence @ incidence.T).astype(np.int64)
        return counts
