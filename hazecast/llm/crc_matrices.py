"""Vectorized CRC-32 that stacks equal-length strings into a matrix and processes it by column.

CRC is linear, so long strings are split into segments that go into the same matrices and are
combined afterwards. This keeps the computation vectorized for text without spaces, where word
lengths vary widely.
"""

import numpy as np

from hazecast.llm.ragged import Ragged, run_start_mask, sizes_to_offsets

# The reflected CRC-32 generator polynomial, and the mask used as the initial value and final XOR.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)
# Maximum segment length, and therefore the maximum matrix width.
SEGMENT_BYTES = 64


def _build_byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table


_BYTE_TABLE = _build_byte_table()


def _update_crc_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the CRC registers after each has consumed its row of the byte ``matrix``."""
    for column in matrix.T:
        registers = _BYTE_TABLE[registers.astype(np.uint8) ^ column] ^ (registers >> 8)
    return registers


# Lookup tables that advance a register over a segment of zeros, one for each of its four bytes.
_BYTE_SHIFTS = np.arange(0, 32, 8, dtype=np.uint32)[:, None]
_SKIP_TABLES = _update_crc_registers(
    np.arange(256, dtype=np.uint32) << _BYTE_SHIFTS,
    np.zeros((1, SEGMENT_BYTES), np.uint8),
)


def crc32(strings: Ragged) -> np.ndarray:
    """Return the unsigned CRC-32 of each row of bytes, matching ``zlib.crc32``."""
    segment_counts = np.maximum(-(-strings.sizes // SEGMENT_BYTES), 1)
    first_segments = sizes_to_offsets(segment_counts)[:-1]
    lengths = np.full(segment_counts.sum(), SEGMENT_BYTES, np.uint8)
    lengths[first_segments] = strings.sizes - (segment_counts - 1) * SEGMENT_BYTES
    registers = np.zeros(len(lengths), np.uint32)
    registers[first_segments] = _ALL_ONES

    starts = sizes_to_offsets(lengths)
    by_length = np.argsort(lengths, kind="stable")
    for rows in np.split(by_length, np.flatnonzero(run_start_mask(lengths[by_length])))[
        1:
    ]:
        matrix = strings.values[starts[rows, None] + np.arange(lengths[rows[0]])]
        registers[rows] = _update_crc_registers(registers[rows], matrix)

    checksums = registers[first_segments]
    active_rows = np.arange(len(strings))
    for segment in range(1, segment_counts.max(initial=0)):
        active_rows = active_rows[segment_counts[active_rows] > segment]
        crc_bytes = (checksums[active_rows] >> _BYTE_SHIFTS) & 0xFF
        advanced = np.bitwise_xor.reduce(
            np.take_along_axis(_SKIP_TABLES, crc_bytes, axis=1)
        )
        checksums[active_rows] = (
            advanced ^ registers[first_segments[active_rows] + segment]
        )
    return checksums ^ _ALL_ONES
