"""Build a weighted word-level de Bruijn graph of a corpus and derive phrase counts from it.

In the graph of order ``k``, each ``k``-gram is an edge from its ``k - 1`` word prefix to its
``k - 1`` word suffix, weighted by frequency. Only edges are counted from the texts. A node's count
is the sum of its outgoing edge weights plus the number of text segments that end in it. Segment
endings are also represented as edges, padded with empty words. The nodes are then the edges of the
next lower order, and so on down to unigrams and the total word count.

Most edges are distinct, so they are shuffled in compressed blocks instead of one row each. They are
pre-aggregated before every shuffle and partitioned by the full n-gram, so no word, bigram or scope
becomes a hot key.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.byte_words import find_words, is_any_of, to_lowercase_bytes
from hazecast.llm.frames import (
    SLICE_BYTES,
    ScratchSpace,
    sanitize_utf8,
    get_shuffle_partitions,
    slice_texts,
)
from hazecast.llm.ragged import Ragged, run_start_mask, sizes_to_offsets
from hazecast.llm.words import GOLDEN_GAMMA, mix64

# Both kinds of delimiter separate words. Phrases never cross a segment delimiter.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
# Approximate amount of text whose n-grams a worker aggregates at a time.
BUCKET_BYTES = 2 * SLICE_BYTES
# A worker merges its buffer after receiving this many more n-grams or packed blocks.
MERGE_GRAMS = 1 << 21
MERGE_PARCELS = 1 << 16

# A block is ``settled`` once its weights are the final counts of frequent n-grams.
_PACKED_GRAMS_SCHEMA = "bucket int, settled boolean, grams binary, weights binary"
_PHRASE_KEY = ["scope", "phrase"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _Grams:
    """Weighted n-grams, each encoded as its scope, its space-prefixed words and a newline."""

    spellings: pa.Array
    weights: np.ndarray

    @classmethod
    def total(cls, chunks: Iterable["_Grams"]) -> "_Grams":
        """Sum weights by n-gram. Memory scales with distinct n-grams, not with ``chunks``."""
        buffer = [cls(pa.array([], pa.binary()), np.empty(0, np.int64))]
        num_unmerged = 0
        for chunk in chunks:
            if num_unmerged > MERGE_GRAMS or len(buffer) > MERGE_PARCELS:
                buffer, num_unmerged = [cls._merged(buffer)], 0
            buffer.append(chunk)
            num_unmerged += len(chunk.weights)
        return cls._merged(buffer)

    @classmethod
    def _merged(cls, chunks: list["_Grams"]) -> "_Grams":
        encoded = pa.concat_arrays(
            [chunk.spellings for chunk in chunks]
        ).dictionary_encode()
        weights = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            weights,
            encoded.indices.to_numpy(),
            np.concatenate([c.weights for c in chunks]),
        )
        return cls(encoded.dictionary, weights)

    @classmethod
    def unpack(cls, row: dict, codec: zstandard.ZstdDecompressor) -> "_Grams":
        data = np.frombuffer(codec.decompress(row["grams"]), np.uint8)
        ngrams = Ragged(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))
        return cls(
            ngrams.to_binary(), np.frombuffer(codec.decompress(row["weights"]), "<i8")
        )

    def take(self, indices: np.ndarray) -> "_Grams":
        return _Grams(self.spellings.take(indices), self.weights[indices])

    def frequent(self, min_weight: int) -> "_Grams":
        """Keep n-grams with at least ``min_weight``, excluding padded end-of-segment markers."""
        is_padded = pc.ends_with(self.spellings, " \n").to_numpy(zero_copy_only=False)
        return self.take(np.flatnonzero((self.weights >= min_weight) & ~is_padded))

    def outflow(self) -> "_Grams":
        """Return the source nodes of these edges, each with its total outgoing weight."""
        data = Ragged.from_binary(self.spellings)
        spaces = np.flatnonzero(data.values == ord(" ")).reshape(len(data) or 1, -1)
        last_spaces = spaces[:, -1:].ravel()
        values = data.values.copy()
        values[last_spaces] = ord("\n")
        offsets = np.insert(data.starts, np.arange(1, len(data) + 1), last_spaces + 1)
        return _Grams.total(
            [_Grams(Ragged(values, offsets).to_binary()[::2], self.weights)]
        )

    def parcels(self, buckets: int, settled: bool = False) -> Batches:
        """Hash-partition the n-grams into ``buckets``, one compressed row per non-empty bucket."""
        if not len(self.weights):
            return
        bucket_ids = (_hash_strings(self.spellings) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        sort_indices = np.argsort(bucket_ids, kind="stable")
        ngrams = self.take(sort_indices)
        bucket_ids = bucket_ids[sort_indices]
        offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
        data = Ragged.from_binary(ngrams.spellings)
        codec = zstandard.ZstdCompressor(level=1)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                "settled": np.full(len(offsets) - 1, settled),
                "grams": list(
                    map(codec.compress, Ragged(data.values, data.starts[offsets]))
                ),
                "weights": list(
                    map(codec.compress, Ragged(ngrams.weights.astype("<i8"), offsets))
                ),
            }
        )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash non-empty strings eight bytes at a time, in slices that fit in the CPU cache."""
    hashes = []
    for rows in slice_texts(strings, 1 << 18):
        data = Ragged.from_binary(strings[rows])
        padded = np.append(data.values, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(data.values), "<u8", padded, strides=(1,))
        chunk_counts = (data.sizes + 7) // 8
        offsets = sizes_to_offsets(chunk_counts)
        positions = 8 * np.arange(offsets[-1]) + np.repeat(
            data.starts[:-1] - 8 * offsets[:-1], chunk_counts
        )
        remaining = (np.repeat(data.starts[1:], chunk_counts) - positions).view(
            np.uint64
        )
        chunks = uint64_view[positions] << 8 * (8 - np.minimum(remaining, 8))
        hashes.append(
            np.add.reduceat(mix64(chunks + remaining * GOLDEN_GAMMA), offsets[:-1])
        )
    return np.concatenate(hashes)


def _extract_edges(texts: pa.Array, scopes: pa.Array, order: int) -> _Grams:
    """Count the edges starting at each word, padding those that run past the end of a segment."""
    data = to_lowercase_bytes(texts)
    words, positions = find_words(data, SEGMENT_DELIMITERS + WORD_DELIMITERS)
    boundaries = np.append(
        np.flatnonzero(is_any_of(data.values, SEGMENT_DELIMITERS)), data.starts
    )
    # Repeating a word's start offset inserts empty words before it.
    repeats = np.ones(len(words) + 1, np.int64)
    repeats[np.searchsorted(positions, boundaries)] = order
    padded = Ragged(words.values, np.repeat(words.starts, repeats))
    edge_starts = np.flatnonzero(padded.sizes)
    tokens = padded.to_binary()
    text_indices = Ragged(positions, np.searchsorted(positions, data.starts)).owners
    *leading, last = (tokens.take(edge_starts + offset) for offset in range(order))
    terminated = pc.binary_join_element_wise(last, b"", b"\n")
    edge_scopes = scopes.cast(pa.binary()).take(text_indices)
    ngrams = pc.binary_join_element_wise(edge_scopes, *leading, terminated, b" ")
    return _Grams.total([_Grams(ngrams, np.ones(len(edge_starts), np.int64))])


def _sum_by_bucket(batches: Batches) -> Iterator[tuple[bool, _Grams]]:
    codec = zstandard.ZstdDecompressor()
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (_, settled), group in groupby(rows, itemgetter("bucket", "settled")):
        yield settled, _Grams.total(_Grams.unpack(row, codec) for row in group)


def count_phrases(
    documents: DataFrame, text: Column, scope: Column, order: int, min_count: int
) -> DataFrame:
    """Count phrases of up to ``order`` words that occur at least ``min_count`` times in a scope.

    Returns ``scope``, ``phrase``, ``length`` (in words) and ``count``. The empty phrase holds the
    scope's total word count. Only ASCII letters are lower-cased. The scope must not be null.
    """
    texts = documents.select(
        sanitize_utf8(text).alias("text"),
        F.url_encode(sanitize_utf8(scope)).alias("scope"),
    )
    (total_bytes,) = documents.agg(F.sum(F.octet_length(text))).first()
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    buckets = num_partitions * math.ceil(
        (total_bytes or 1) / BUCKET_BYTES / num_partitions
    )

    def count_edges(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_texts(batch["text"], 2 * SLICE_BYTES):
                yield from _extract_edges(
                    batch["text"][rows], batch["scope"][rows], order
                ).parcels(buckets)

    def emit_packed(frequent: _Grams, prefixes: _Grams) -> Batches:
        return chain(frequent.parcels(buckets, settled=True), prefixes.parcels(buckets))

    def emit_rows(*results: _Grams) -> Batches:
        return (
            pa.record_batch({"gram": result.spellings, "count": result.weights})
            for result in results
        )

    def reduce_order(
        packed_df: DataFrame, emit: Callable[..., Batches], schema: str
    ) -> DataFrame:
        def aggregate_buckets(batches: Batches) -> Batches:
            for settled, edges in _sum_by_bucket(batches):
                prefixes = _Grams.total([]) if settled else edges.outflow()
                yield from emit(edges.frequent(min_count), prefixes)

        partitioned = packed_df.repartitionById(
            num_partitions, "bucket"
        ).sortWithinPartitions("bucket", "settled")
        return partitioned.mapInArrow(aggregate_buckets, schema)

    packed_df = texts.mapInArrow(count_edges, _PACKED_GRAMS_SCHEMA)
    for _ in range(order - 1):
        packed_df = reduce_order(packed_df, emit_packed, _PACKED_GRAMS_SCHEMA)
    ngrams = reduce_order(packed_df, emit_rows, "gram binary, count long")
    totals = ngrams.groupBy("gram").agg(F.sum("count").alias("count"))
    return totals.selectExpr(
        r"split(btrim(string(gram), '\n'), ' ') AS parts", "count"
    ).selectExpr(
        "url_decode(parts[0]) AS scope",
        "array_join(slice(parts, 2, size(parts)), ' ') AS phrase",
        "size(parts) - 1 AS length",
        "count",
    )


@dataclass(frozen=True)
class CompactGraph:
    """The frequent subgraph, with each non-branching path compacted into one row.

    A node is internal if a single incoming edge and a single outgoing edge each have its full
    weight. ``paths`` holds the maximal chains of edges through internal nodes, i.e. phrases that
    always occur in full. ``shorter`` holds the remaining nodes and all shorter phrases. Both have
    ``scope``, ``phrase`` and ``count`` columns.
    """

    paths: DataFrame
    shorter: DataFrame


def compact(counts: DataFrame, order: int, scratch: ScratchSpace) -> CompactGraph:
    """Compact the graph given by the materialized output of ``count_phrases``.

    A path is never longer than one text segment. Segments are finite, so no path is a cycle.
    """
    edges = counts.where(F.col("length") == order).select(
        "scope",
        "count",
        F.col("phrase").alias("edge"),
        F.substring_index("phrase", " ", order - 1).alias("source"),
        F.substring_index("phrase", " ", 1 - order).alias("target"),
    )
    nodes = counts.where(F.col("length") == order - 1)
    in_edges, out_edges = (
        edges.withColumnRenamed(endpoint, "phrase") for endpoint in ("target", "source")
    )
    key_and_count = [*_PHRASE_KEY, "count"]
    internal_nodes = nodes.join(out_edges, key_and_count, "left_semi").join(
        in_edges, key_and_count
    )
    predecessors = internal_nodes.select(
        *_PHRASE_KEY, F.col("edge").alias("head"), F.lit(1).alias("steps")
    )
    path_heads = _resolve_path_heads(predecessors, order, scratch)

    last_word = F.substring_index("edge", " ", -1)
    path_edges = out_edges.join(path_heads, _PHRASE_KEY, "left").select(
        "scope",
        "count",
        F.coalesce("head", "edge").alias("head"),
        F.struct("steps", F.nvl2("steps", last_word, "edge").alias("words")).alias(
            "part"
        ),
    )
    path_phrase = F.array_join(
        F.sort_array(F.collect_list("part"))["words"], " "
    ).alias("phrase")
    paths = (
        path_edges.groupBy("scope", "head", "count")
        .agg(path_phrase)
        .select(*key_and_count)
    )
    shorter = counts.where(F.col("length") < order).join(
        path_heads, _PHRASE_KEY, "left_anti"
    )
    return CompactGraph(scratch.table(paths, "paths"), scratch.table(shorter, "nodes"))


def _resolve_path_heads(
    predecessors: DataFrame, order: int, scratch: ScratchSpace
) -> DataFrame:
    """Resolve each internal node's ``head`` from its incoming edge to the first edge of its path.

    Uses pointer jumping: each iteration triples the number of ``steps`` a pointer spans.
    """
    state = scratch.table(predecessors.withColumn("moving", F.lit(True)), "heads")
    while not state.where("moving").isEmpty():
        pointers = state.drop("moving").toDF(
            "scope", "source", "further_head", "further_steps"
        )
        for _ in range(2):
            with_source = state.withColumn(
                "source", F.substring_index("head", " ", order - 1)
            )
            state = with_source.join(pointers, ["scope", "source"], "left").selectExpr(
                *_PHRASE_KEY,
                "coalesce(further_head, head) AS head",
                "steps + coalesce(further_steps, 0) AS steps",
                "further_head IS NOT NULL AS moving",
            )
        state = scratch.table(state, "heads")
    return state.drop("moving")
