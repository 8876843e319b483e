"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006. Token IDs are stored in
binary columns as little-endian uint32 values, so a data loader can read them without parsing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.byte_bpe import ByteBpeTokenizer
from hazecast.llm.frames import map_texts, temp_column_name
from hazecast.llm.ragged import Ragged, sizes_to_offsets
from hazecast.runtime import materialize

# Use larger slices than usual, since each distinct word is encoded only once per slice.
_SLICE_BYTES = 4 << 20
_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def tokenize_and_chunk(
    documents_df: DataFrame,
    tokenizer: ByteBpeTokenizer,
    eos_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns the ID column with ``piece`` (zero-based index), ``start`` (token offset within the
    document), ``length`` and ``ids``. Only a document's first piece can be shorter than
    ``capacity``. A null or empty text produces just ``eos_id``. Every row is treated as a document,
    including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces empty output.
    """

    def chunk_texts(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts)
        token_ids = np.insert(encoded.values, encoded.starts[1:], eos_id).astype(
            "<u4", copy=False
        )
        piece_counts = encoded.sizes // capacity + 1
        offsets = sizes_to_offsets(piece_counts)
        piece_index = np.arange(offsets[-1]) - np.repeat(offsets[:-1], piece_counts)
        end = (
            np.repeat(encoded.sizes % capacity + 1, piece_counts)
            + piece_index * capacity
        )
        start = np.maximum(end - capacity, 0)
        pieces = Ragged(token_ids, sizes_to_offsets(end - start)).to_binary()
        fields = [piece_index.astype(np.int32), start, end - start, pieces]
        structs = pa.StructArray.from_arrays(
            fields, ["piece", "start", "length", "ids"]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)

    pieces = map_texts(F.col(text_col), chunk_texts, _PIECES_SCHEMA, _SLICE_BYTES)
    return documents_df.select(id_col, F.inline_outer(pieces))


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 1024,
    pool_pieces: int = 20_000,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing any existing values.

    Within a sequence, pieces are contiguous from offset 0. Pieces are hash-partitioned into pools
    of about ``pool_pieces``, and each pool is packed independently, longest first. Each pool is a
    representative sample of lengths, so this costs only about one extra sequence per pool. The
    result is deterministic regardless of input partitioning, so task retries are safe. Other
    columns are passed through; drop ``ids`` first if only the packing plan is needed.
    """
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"), "pieces")
    num_pools = max(1, math.ceil(pieces_df.count() / pool_pieces))

    def assign_bins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = SumOfSquaresPacker(capacity)
        for lengths in batches:
            placements = np.array(
                [packer.place(length) for length in lengths.to_pylist()]
            )
            yield pa.StructArray.from_arrays(list(placements.T), ["bin", "offset"])

    # Each task packs one pool, and only the lengths are sent to the Python worker.
    piece_hash = F.xxhash64(id_col, "piece", "length")
    temp_col = temp_column_name("place")
    pool_id = F.pmod(piece_hash, F.lit(num_pools)).cast("int")
    partitioned_df = pieces_df.repartitionById(num_pools, pool_id).sortWithinPartitions(
        F.desc("length"), piece_hash
    )
    assign_bins_udf = F.arrow_udf(
        assign_bins, "bin long, offset long"
    ).asNondeterministic()
    placement_cols = {
        "sequence_id": F.col(temp_col)["bin"] * num_pools + pool_id,
        "offset": F.col(temp_col)["offset"],
    }
    return (
        partitioned_df.withColumn(temp_col, assign_bins_udf("length"))
        .withColumns(placement_cols)
        .drop(temp_col)
    )


class SumOfSquaresPacker:
    """Online bin packer for bins of size ``capacity``.

    Let ``n[g]`` be the number of open bins with remaining capacity ``g``. Each item goes to the open
    bin that minimizes the sum of ``n[g] ** 2``, with ties broken by tightest fit. A new bin is opened
    only if none has room, because the input is finite and extra bins would stay partly empty.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity, self._opened = capacity, 0
        self._counts = np.zeros(capacity, np.int64)
        self._bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its zero-based bin ID and its offset within that bin."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"A length must be 1 to {self._capacity}, not {length}.")
        counts = self._counts
        residual_gaps = np.flatnonzero(self._counts[length:])
        if len(residual_gaps):
            cost_deltas = 2 * (
                counts[residual_gaps] - counts[residual_gaps + length]
            ) + (residual_gaps > 0)
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            bin_id = self._bins_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, bin_id = self._capacity, self._opened
            self._opened += 1
        if gap > length:
            self._bins_by_gap[gap - length].append(bin_id)
            counts[gap - length] += 1
        return bin_id, self._capacity - gap


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its token ``ids`` and ``pieces`` for building attention masks."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", id_col, "piece", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), pieces.alias("pieces")
    )
