"""Vectorized byte-level word splitting on ASCII separators for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.ragged import Ragged, sizes_to_offsets


def to_lowercase_bytes(texts: pa.Array) -> Ragged:
    """Return each text's UTF-8 bytes with A-Z lowercased. Null texts produce empty rows."""
    return Ragged.from_binary(pc.ascii_lower(texts))


def is_any_of(values: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(values.tobytes().translate(lookup_table), bool)


def find_words(texts: Ragged, separators: bytes) -> tuple[Ragged, np.ndarray]:
    """Return the bytes of every word, in order, and each word's start offset in ``texts``."""
    in_word = ~is_any_of(texts.values, separators)
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.starts] = False
    first_idx = np.flatnonzero(in_word & ~is_continuation[:-1])
    last_idx = np.flatnonzero(in_word & ~is_continuation[1:])
    return (
        Ragged(texts.values[in_word], sizes_to_offsets(last_idx - first_idx + 1)),
        first_idx,
    )
