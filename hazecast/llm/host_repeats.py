"""Count, for each token of a page, how many of its host's pages share a long substring covering it.

The token streams of a host's pages are concatenated, and a suffix array groups equal substrings.
Large hosts are split into partitions that fit in a worker's memory. Page counts are then summed
across partitions by substring hash, giving the same result as one suffix array for the whole host.

Only the minimal long substrings that start or end at each token need to be counted. Any other long
substring covering a token contains a minimal one that also covers it, so it cannot be shared by
more pages.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import ScratchSpace, broadcast_if_small, skew_join_aggregate
from hazecast.llm.ragged import Ragged, run_start_mask, sizes_to_offsets
from hazecast.llm.suffix_array import SuffixArray
from hazecast.llm.words import mix64

# A token is a 64-bit hash whose lowest byte stores its length in characters, capped at this value.
MAX_TOKEN_LENGTH = 0xFF
# Target number of tokens per suffix array. A page with more tokens is not split.
PART_TOKENS = 1 << 13

_SUBSTRING_SCHEMA = "substring long, pages int, length int, places array<struct<page: long, first: int>>"


def find_shared_spans(
    streams: DataFrame, min_length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``page`` that shares text within its host, with its shared token ``spans``.

    ``streams`` is a materialized table of ``host``, ``page`` and ``tokens``, with one row per
    distinct page. Each span has its ``first`` token index, its ``length`` in tokens and the number
    of ``pages`` that contain it. Substrings must have at least ``min_length`` characters. The first
    and last token of each stream must each meet that length on their own, so that no substring
    crosses a page boundary.
    """
    num_parts = F.ceil(F.sum(F.octet_length("tokens")) / (8 * PART_TOKENS)).alias(
        "parts"
    )
    large_hosts = scratch.table(
        streams.groupBy("host").agg(num_parts).where("parts > 1"), "hosts"
    )
    salted = streams.join(broadcast_if_small(large_hosts), "host", "left").selectExpr(
        "xxhash64(host, pmod(page, coalesce(parts, 1))) AS part",
        "host",
        "page",
        "tokens",
    )

    def find_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(_split_by_partition(batches), itemgetter(0)):
            yield _aggregate_substrings(
                pa.concat_batches([rows for _, rows in chunks]), min_length
            )

    substrings = salted.repartition("part").sortWithinPartitions("part")
    substrings = scratch.table(
        substrings.mapInArrow(find_substrings, _SUBSTRING_SCHEMA), "substrings"
    )
    page_counts = (
        substrings.groupBy("substring")
        .agg(F.sum("pages").alias("pages"))
        .where("pages > 1")
    )
    shared = skew_join_aggregate(substrings.drop("pages"), page_counts, "substring")
    occurrences = shared.select("length", "pages", F.inline("places"))
    spans = F.collect_list(F.struct("first", "length", "pages")).alias("spans")
    return occurrences.groupBy("page").agg(spans)


def _split_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(partition_ids)), len(batch)]
        ):
            yield partition_ids[start], batch[start:stop]


def _aggregate_substrings(pages: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return one row per distinct substring in a partition, with its page count and occurrences."""
    stream = Ragged.from_binary(pages["tokens"], "<u8")
    starts, lengths = _find_minimal_substrings(
        stream.values & np.uint64(MAX_TOKEN_LENGTH), min_length
    )
    groups = SuffixArray(stream.values).group(starts, lengths)
    order = np.lexsort((starts, groups))
    starts = starts[order]
    lengths = lengths[order]
    is_group_start = run_start_mask(groups[order])
    page_indices = stream.owners[starts]
    group_starts = np.flatnonzero(is_group_start)
    occurrences = {
        "page": pages["page"].take(page_indices),
        "first": (starts - stream.starts[page_indices]).astype(np.int32),
    }
    offsets = np.append(group_starts, len(starts)).astype(np.int32)
    hashes = _hash_substrings(
        stream.values, starts[group_starts], lengths[group_starts]
    )
    return pa.record_batch(
        {
            "substring": hashes.view(np.int64) ^ pages["host"][0].as_py(),
            "pages": np.add.reduceat(
                is_group_start | run_start_mask(page_indices),
                group_starts,
                dtype=np.int32,
            ),
            "length": lengths[group_starts].astype(np.int32),
            "places": pa.ListArray.from_arrays(
                offsets, pa.record_batch(occurrences).to_struct_array()
            ),
        }
    )


def _find_minimal_substrings(
    token_lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the minimal substrings, without duplicates.

    These are the shortest substrings of at least ``min_length`` characters that start or end at
    each token.
    """
    char_offsets = sizes_to_offsets(token_lengths.astype(np.int64))
    indices = np.arange(len(token_lengths))
    ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_length)
    starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_length, side="right") - 1
    )
    is_new = ends[starts] != indices + 1
    starts = np.append(indices, starts[is_new])
    ends = np.append(ends, indices[is_new] + 1)
    return starts, ends - starts


def _hash_substrings(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    active_rows = np.arange(len(starts))
    for offset in range(lengths.max()):
        active_rows = active_rows[lengths[active_rows] > offset]
        hashes[active_rows] = mix64(
            hashes[active_rows] + tokens[starts[active_rows] + offset]
        )
    return hashes
