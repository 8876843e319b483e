"""Helpers for processing Arrow record batches in Spark tasks."""

import pickle
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]


def find_series_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row of each series in a batch sorted by ``keys``."""
    is_start = np.zeros(batch.num_rows, dtype=bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)


def split_by_series(batch: pa.RecordBatch, keys: Sequence[str]) -> Batches:
    """Split a batch sorted by ``keys`` into one slice per series."""
    starts = find_series_starts(batch, keys)
    return map(batch.slice, starts, np.diff(starts, append=len(batch)))


def compress_arrays(arrays: object) -> bytes:
    """Serialize and compress arrays into a single value for a Spark binary column."""
    serialized = pickle.dumps(arrays, protocol=5)
    return len(serialized).to_bytes(8) + pa.compress(serialized, "zstd", asbytes=True)


def decompress_arrays(value: bytes) -> Any:
    """Decompress and deserialize a value produced by ``compress_arrays``."""
    return pickle.loads(
        pa.decompress(memoryview(value)[8:], int.from_bytes(value[:8]), "zstd")
    )
