"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

If two sets meet the similarity threshold, their prefixes share a token under *any* token ordering.
Each ordering is therefore a lossless filter, and only pairs that pass all of them are verified
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

1. Prefilter by hash order, which needs no statistics. Using a quarter of each document's tokens,
   this prunes the many documents that overlap too little with the corpus to have any match.
2. Order by ascending document frequency, which keeps boilerplate out of the prefixes. Documents
   that share a prefix token are grouped into a cell. Its blocking key is the id of that token's
   anchor, the most typical of those documents.
3. Within each cell, intersect the candidates from the frequency order and from additional hash
   orders, then verify the remaining pairs on the full sets.

Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.components import group_exact_duplicates, with_components
from hazecast.llm.frames import (
    ScratchSpace,
    broadcast_if_small,
    skew_join_aggregate,
    map_groups,
    map_texts,
    sanitize_utf8,
    slice_texts,
)
from hazecast.llm.ragged import Ragged, run_start_mask
from hazecast.llm.tiles import (
    BLOCK_ROWS,
    block_count,
    assign_tiles,
    deduplicate_tile_pairs,
    link_tiles,
    find_component_roots,
)
from hazecast.llm.words import mix64, hash_ngrams, hash_words
from hazecast.runtime import materialize

# Approximate maximum bucket size and minimum bucket count for counting prefilter tokens.
_TOKENS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 256
# Sentinel for a prefilter token that the same task has already seen in other documents.
_KNOWN_SHARED = 0
# When a cell is split into blocks, a set of this many shingles counts as one row. The weight is
# capped so that a block fits several sets. Otherwise a cell could have more blocks than documents.
_SHINGLES_PER_WEIGHT_UNIT = 1024
_MAX_ROW_WEIGHT = BLOCK_ROWS / 4


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for matching sets of ``shingle_words``-word shingles by Jaccard similarity.

    Two sets match if their intersection is at least ``percent`` of their union. Candidates are
    prefix-filtered by frequency order and by ``hash_orders`` additional hash orders.
    """

    shingle_words: int = 5
    percent: int = 80
    hash_orders: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent must be 1 to 100."
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles, sorted by hash."""
        return hash_ngrams(
            hash_words(pc.ascii_lower(texts)), self.shingle_words
        ).distinct()[0]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens that each set must share with any match."""
        return (sizes * self.percent + 99) // 100

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self.least_overlap(sizes) + 1

    def screening_extension(self, sizes: np.ndarray) -> np.ndarray:
        """Return the extra prefix length for prefiltering. Each extra token adds one required overlap."""
        return self.least_overlap(sizes) // 12

    def candidates(self, sets: Ragged, rare_prefixes: Ragged) -> np.ndarray:
        """Return a mask of the pairs that pass the size filter and every prefix filter."""
        size_mask = sets.sizes[:, None] >= self.least_overlap(sets.sizes)
        pairs = size_mask & size_mask.T & (rare_prefixes.overlaps() > 0)
        for _ in range(self.hash_orders):
            sets = sets.with_values(mix64(sets.values))
            pairs &= sets.sorted().head(self.prefix_sizes(sets.sizes)).overlaps() > 0
        np.fill_diagonal(pairs, False)
        return pairs

    def linked(self, tile: pa.RecordBatch) -> np.ndarray:
        """Verify a tile's candidate pairs and return the adjacency matrix of matching rows."""
        sets = Ragged.from_lists(tile["shingles"])
        sets = sets.with_values(sets.values.view(np.uint64))
        pairs = self.candidates(sets, Ragged.from_lists(tile["prefix"]))
        candidate_rows = np.flatnonzero(pairs.any(axis=1))
        sets = sets.take(candidate_rows)
        intersection = sets.overlaps()
        union = sets.sizes[:, None] + sets.sizes - intersection
        pairs[np.ix_(candidate_rows, candidate_rows)] &= (
            100 * intersection >= self.percent * union
        )
        return pairs


def jaccard_groups(
    documents: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns each document's id, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than one
    shingle becomes a single shingle. Null texts and texts without words never match, not even each
    other. The threshold is inclusive. Rows with a null id are dropped. Rows that share an id are
    treated as one document, and if their texts differ one is chosen by hash. Long texts are not
    truncated. Other columns are ignored, and empty input produces an empty result.

    ``count_links`` adds ``n_links``, the number of other documents matched directly. This requires
    comparing all near-duplicates pairwise, which is not needed for the components alone.
    """
    texts = documents.select(
        F.col(id_col).cast("long").alias("id"),
        sanitize_utf8(F.col(text_col)).alias("text"),
    )
    with ScratchSpace() as scratch:
        members = group_exact_duplicates(_compute_profiles(texts, similarity), scratch)
        candidates = scratch.table(
            _prefilter_candidates(texts, members, similarity), "screened"
        )
        sets = scratch.table(_build_shingle_sets(texts, candidates, similarity), "sets")
        keyed_sets = scratch.table(
            _with_blocking_keys(sets, similarity, scratch), "placed"
        )
        rows = keyed_sets.withColumn("cell", F.explode("cells"))
        find_edges = _find_all_edges if count_links else _find_spanning_edges
        groups = with_components(
            members, find_edges(rows, similarity, scratch), scratch
        )
        result = groups.select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            "component_id",
            "n_links",
        )
        return materialize(
            result if count_links else result.drop("n_links"), "jaccard-groups"
        )


def _hash_shingle_sets(sets: Ragged) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(row) if len(row) else None for row in sets], "binary"
    )


def _compute_profiles(texts: DataFrame, similarity: JaccardConfig) -> DataFrame:
    def profile_batch(batch: pa.Array) -> pa.Array:
        sets = similarity.sets(batch)
        # Use the smallest set that could match, since it has the shortest prefix extension.
        min_shared = (
            similarity.screening_extension(similarity.least_overlap(sets.sizes)) + 1
        )
        fields = [_hash_shingle_sets(sets), pa.array(sets.sizes), pa.array(min_shared)]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "needed"])

    profile = map_texts(
        F.col("text"), profile_batch, "digest binary, size long, needed long"
    )
    return texts.select("id", profile.alias("profile")).select("id", "profile.*")


def _prefilter_candidates(
    texts: DataFrame, members: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the representatives whose hash-order prefix shares enough tokens with other prefixes."""
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    total_tokens = similarity.prefix_sizes(
        total_shingles
    ) + similarity.screening_extension(total_shingles)
    buckets = max(_MIN_BUCKETS, math.ceil(total_tokens / _TOKENS_PER_BUCKET))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                sets = similarity.sets(batch["text"][rows])
                extension = similarity.screening_extension(sets.sizes)
                prefixes = sets.head(similarity.prefix_sizes(sets.sizes) + extension)
                yield _bucket_prefix_tokens(
                    prefixes, batch["id"][rows].to_numpy(), buckets
                )

    postings = texts.dropna(subset="id").mapInArrow(
        emit_postings, "bucket long, tokens binary, ids binary"
    )
    partial_counts = map_groups(
        postings, ["bucket"], _count_shared_tokens, "id long, shared long"
    )
    shared_counts = partial_counts.groupBy("id").agg(F.sum("shared").alias("shared"))
    representatives = members.where("id = representative").join(shared_counts, "id")
    return representatives.where("shared >= needed").select("id", "digest", "copies")


def _bucket_prefix_tokens(
    prefixes: Ragged, ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack prefix tokens and their document ids into one row per bucket.

    At most two occurrences of a token go to its own bucket. The rest are spread across all buckets
    by document id, so hot tokens do not cause skew. Tokens are truncated to 32 bits for the
    shuffle, which can only cause false positives.
    """
    order = np.argsort(prefixes.values, kind="stable")
    tokens = prefixes.values[order]
    doc_ids = ids[prefixes.owners[order]]
    overflow_indices = np.flatnonzero(tokens[2:] == tokens[:-2]) + 2
    partition_keys = tokens >> np.uint64(32)
    partition_keys[overflow_indices] = mix64(doc_ids[overflow_indices].view(np.uint64))
    tokens[overflow_indices] = _KNOWN_SHARED
    bucket_ids = (partition_keys % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts[:-1]]].astype(np.int64),
            "tokens": Ragged(tokens[order].astype(np.uint32), starts).to_binary(),
            "ids": Ragged(doc_ids[order], starts).to_binary(),
        }
    )


def _count_shared_tokens(parcels: pa.RecordBatch) -> dict[str, np.ndarray]:
    tokens = Ragged.from_binary(parcels["tokens"], np.uint32).values
    doc_ids = Ragged.from_binary(parcels["ids"], np.int64).values
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (counts[inverse] > 1) | (tokens == _KNOWN_SHARED)
    ids, totals = np.unique(doc_ids[is_shared], return_counts=True)
    return {"id": ids, "shared": totals}


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                chunk = batch[rows]
                sets = similarity.sets(chunk["text"])
                shingles = sets.with_values(sets.values.view(np.int64)).to_lists()
                result = chunk.select(["id", "copies"]).append_column(
                    "shingles", shingles
                )
                yield result.filter(pc.equal(_hash_shingle_sets(sets), chunk["digest"]))

    candidate_texts = texts.join(broadcast_if_small(candidates), "id")
    return candidate_texts.mapInArrow(
        shingle_partition, "id long, copies long, shingles array<long>"
    )


def _with_blocking_keys(
    sets: DataFrame, similarity: JaccardConfig, scratch: ScratchSpace
) -> DataFrame:
    """Add the shared tokens of the frequency-order ``prefix``, and their anchor ids as ``cells``.

    A set is ``passive`` if too few of its tokens occur elsewhere for it to match a set of the same
    size. It can only be the larger set in a pair, so two passive sets (e.g. pages generated from
    one template) never match.
    """
    sets_with_size = sets.withColumn("size", F.size("shingles"))
    postings = sets_with_size.select("id", "size", F.explode("shingles").alias("token"))
    frequencies = postings.groupBy("token").count().where("count > 1")
    # Ranked by descending frequency, the prefix is everything after the first (minimum overlap - 1)
    # tokens. Tokens unique to one document would sort last, so they do not need to be ranked.
    doc_window = Window.partitionBy("id")
    ranked = skew_join_aggregate(postings, frequencies, "token").withColumn(
        "rank", F.dense_rank().over(doc_window.orderBy(F.desc("count"), "token"))
    )
    passive_expr = f"{100 + similarity.percent}L * shared < {2 * similarity.percent}L * size AS passive"
    prefixes = (
        ranked.withColumn("shared", F.max("rank").over(doc_window))
        .where(f"100L * rank >= {similarity.percent}L * size")
        .selectExpr("id", "token", "1 - shared / size AS novelty", passive_expr)
    )
    prefixes = scratch.table(prefixes, "prefixes")
    anchors = prefixes.groupBy("token").agg(
        F.min(F.struct("novelty", "id"))["id"].alias("anchor"),
        F.count("*").alias("holders"),
    )
    blocking_keys = (
        skew_join_aggregate(prefixes, anchors.where("holders > 1"), "token")
        .groupBy("id", "passive")
        .agg(
            F.collect_set("token").alias("prefix"),
            F.collect_set("anchor").alias("cells"),
        )
    )
    return sets.join(blocking_keys, "id").dropDuplicates(["id"])


def _row_weight() -> Column:
    return F.least(
        F.greatest(F.size("shingles") / _SHINGLES_PER_WEIGHT_UNIT, F.lit(1.0)),
        F.lit(_MAX_ROW_WEIGHT),
    )


def _find_all_edges(
    rows: DataFrame, similarity: JaccardConfig, scratch: ScratchSpace
) -> DataFrame:
    tiles = assign_tiles(rows, scratch, _row_weight(), settled=F.col("passive"))
    edges = link_tiles(
        tiles, lambda tile: deduplicate_tile_pairs(tile, similarity.linked(tile))
    )
    return scratch.table(edges, "links")


def _find_spanning_edges(
    rows: DataFrame, similarity: JaccardConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return enough edges to produce the same connected components as the full similarity graph.

    Each block of a cell is first compared internally and with the cell's anchor. Documents
    connected to the anchor need no further comparison with each other, so a cluster of
    near-duplicates takes linear time. Passive documents need no comparison with each other either.
    The larger of these two groups is flagged as ``settled``, and only the remaining documents are
    compared with every block of their cell.
    """

    def find_block_components(block: pa.RecordBatch) -> dict[str, np.ndarray]:
        ids, cell, block_counts = (
            block[name].to_numpy() for name in ("id", "cell", "blocks")
        )
        roots = find_component_roots(ids, similarity.linked(block))
        flags = {
            "anchored": roots == roots[ids == cell],
            "passive": np.array(block["passive"]),
        }
        return {"cell": cell, "blocks": block_counts, "id": ids, "root": roots} | flags

    rows = rows.drop("cells")
    # These blocks are never compared with each other, so smaller blocks only reduce comparisons.
    large_cells = rows.groupBy("cell").agg(
        block_count(F.greatest(_row_weight(), F.lit(4))).alias("blocks")
    )
    large_cells = broadcast_if_small(
        scratch.table(large_cells.where("blocks > 1"), "crowded")
    )
    block_ids_expr = (
        "if(id = cell, sequence(0, blocks - 1), array(pmod(xxhash64(id), blocks)))"
    )
    blocks = rows.join(large_cells, "cell", "left").fillna(1, "blocks")
    blocks = blocks.withColumn("block", F.explode(F.expr(block_ids_expr)))
    schema = (
        "cell long, blocks long, id long, root long, anchored boolean, passive boolean"
    )
    block_roots = scratch.table(
        map_groups(blocks, ["cell", "block"], find_block_components, schema), "links"
    )
    edges = block_roots.select("id", "root", F.lit(0).alias("links"))

    split_rows = block_roots.where("blocks > 1")
    if split_rows.where("NOT anchored").isEmpty():
        return edges
    more_passive = F.expr("count_if(passive) > count_if(anchored) AS by_passive")
    split_rows = skew_join_aggregate(
        split_rows, split_rows.groupBy("cell").agg(more_passive), "cell"
    ).selectExpr("cell", "id", "if(by_passive, passive, anchored) AS settled")
    # Deduplicate, since an anchor has one row for every block of its cell.
    split_rows = broadcast_if_small(scratch.table(split_rows.distinct(), "split"))
    members = rows.join(split_rows, ["cell", "id"])
    tiles = assign_tiles(members, scratch, _row_weight(), settled=F.col("settled"))
    return edges.union(scratch.table(link_tiles(tiles, similarity.linked), "links"))
