"""SimHash fingerprinting and near-duplicate search by Hamming distance.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002, and Manku, Jain
and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.components import group_exact_duplicates, with_components
from hazecast.llm.frames import ScratchSpace, map_texts
from hazecast.llm.tiles import assign_tiles, link_tiles
from hazecast.llm.words import mix64, hash_ngrams, hash_words
from hazecast.runtime import materialize

FINGERPRINT_BITS = 64


def simhash(text: Column, term_words: int = 2) -> Column:
    """Compute a deterministic 64-bit SimHash fingerprint of the full text, without truncation.

    Terms are lowercased n-grams of ``term_words`` words; a shorter text is a single term. A term
    that occurs ``n`` times has weight ``1 + floor(log2 n)``, which is added to each bit's total
    where the term's hash has a 1 and subtracted elsewhere. Ties resolve to 0, so null and empty
    texts have fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, term_words=term_words), "long"
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def _compute_fingerprints(texts: pa.Array, term_words: int) -> pa.Array:
    terms, counts = hash_ngrams(hash_words(pc.utf8_lower(texts)), term_words).distinct()
    weights = np.frexp(counts)[1].astype(np.float64)
    bin_offsets = terms.owners * 256
    # Sum the weights per byte value first, which takes 8 passes over the terms instead of 64.
    signs = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1
    bit_totals = [
        np.bincount(bin_offsets + byte, weights, len(terms) * 256).reshape(-1, 256)
        @ signs
        for byte in mix64(terms.values).astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(np.hstack(bit_totals) > 0, bitorder="little").view("<i8")
    )


def build_table_masks(radius: int, blocks: int) -> np.ndarray:
    """Build one key bitmask per hash table, for every combination of ``blocks - radius`` blocks.

    Fingerprints within the radius differ in at most ``radius`` blocks, so their keys match in at
    least one table. Spark groups by hash, so masking replaces permuting those blocks to the front.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"The blocks must be more than the radius and at most {FINGERPRINT_BITS}."
        )
    bounds = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return np.array(
        [sum(key) for key in combinations(block_masks, blocks - radius)], np.uint64
    )


def cluster_by_hamming_distance(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Cluster documents by linking all pairs whose fingerprints differ in at most ``radius`` bits.

    Returns each ID with ``n_links``, the number of other documents within the radius, and
    ``component_id``, the smallest ID in its connected component. More ``blocks`` give more tables
    with longer keys; six give 20 tables with 32-bit keys, which suits about ten billion documents.

    Null fingerprints never match. Rows with a null ID are dropped, and duplicate IDs use their
    smallest fingerprint. Other columns are ignored, and empty input gives empty output.
    """
    masks = build_table_masks(radius, blocks)
    digests_df = fingerprints.select(F.col(id_col).cast("long"), fingerprint_col).toDF(
        "id", "digest"
    )
    bucket_keys = [
        F.xxhash64(F.lit(table_idx), F.col("digest").bitwiseAND(mask))
        for table_idx, mask in enumerate(masks.view(np.int64).tolist())
    ]
    with ScratchSpace() as scratch:
        members_df = group_exact_duplicates(digests_df, scratch)
        bucketed_df = members_df.where(
            "id = representative AND digest IS NOT NULL"
        ).select(
            "id",
            "copies",
            "digest",
            F.posexplode(F.array(*bucket_keys)).alias("table", "cell"),
        )
        compare = partial(_find_pairs_within_radius, radius=radius, masks=masks)
        links_df = link_tiles(assign_tiles(bucketed_df, scratch), compare)
        components_df = with_components(
            members_df, scratch.table(links_df, "links"), scratch
        )
        result_df = components_df.select(
            F.col("id").alias(id_col), "n_links", "component_id"
        )
        return materialize(result_df, "hamming-groups")


def _find_pairs_within_radius(
    tile: pa.RecordBatch, radius: int, masks: np.ndarray
) -> np.ndarray:
    """Return the adjacency matrix of a tile's pairs within ``radius``.

    To avoid double counting, a pair is reported only in the first table where its keys match.
    """
    fingerprints = tile["digest"].to_numpy().view(np.uint64)
    diff_bits = fingerprints[:, None] ^ fingerprints
    adjacency = np.bitwise_count(diff_bits) <= radius
    earlier_masks = masks[: tile["table"][0].as_py()]
    adjacency[adjacency] = (diff_bits[adjacency][:, None] & earlier_masks).all(axis=1)
    return adjacency
