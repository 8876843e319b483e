"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each node splits its vectors by a random hyperplane through the origin, and vectors near the plane
go to both children (Dasgupta and Sinha, "Randomized Partition Trees for Nearest Neighbor Search",
2015). Each hyperplane is derived from a hash of the node's path, so the forest is never stored or
broadcast: every task routes its own rows to their leaves. The probability of missing a pair depends
only on its angle, not on the distribution of the other vectors.

Each vector lands in about a dozen leaves, so the first pass shuffles an int8-quantized sketch.
Only vectors whose sketches yield a candidate pair are shuffled at full precision and verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.components import group_exact_duplicates, with_components
from hazecast.llm.frames import ScratchSpace, broadcast_if_small, slice_by_size
from hazecast.llm.ragged import Ragged, sizes_to_offsets
from hazecast.llm.tiles import (
    Comparison,
    assign_tiles,
    deduplicate_tile_pairs,
    link_tiles,
)
from hazecast.llm.words import mix64
from hazecast.runtime import materialize

# Total number of vector components that a task routes through a tree at once.
_SLICE_COMPONENTS = 1 << 18
# Standard deviation of a uniform random byte; hyperplane normals use one byte per component.
_UNIFORM_BYTE_STDDEV = math.sqrt((256**2 - 1) / 12)


@dataclass(frozen=True)
class ForestConfig:
    """Settings for a forest of ``trees`` spill trees with about ``leaf_rows`` vectors per leaf.

    Two vectors match if their cosine similarity is at least ``min_cosine``. A vector goes to both
    children if its distance to the hyperplane is less than ``spill`` times the typical separation
    of a threshold pair along the normal. With the defaults, each level replicates 8% of the vectors
    and separates 1.3% of the pairs at the threshold, so the forest's false negative rate for such
    pairs is one in a billion at depth 6 and one in 25,000 at depth 25.
    """

    min_cosine: float = 0.98
    trees: int = 8
    leaf_rows: int = 256
    spill: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not -1 <= self.min_cosine <= 1
            or min(self.trees, self.leaf_rows) < 1
            or self.spill < 0
        ):
            raise ValueError(f"Invalid settings: {self}")

    def depth(self, num_rows: int) -> int:
        """Return the tree depth needed for ``num_rows`` vectors, with a minimum of 2."""
        return math.ceil(math.log2(max(num_rows / self.leaf_rows, 4)))

    def leaves(self, vectors: Ragged, depth: int) -> Ragged:
        """Return each vector's leaf ids across all trees."""
        seed = mix64(np.array([self.seed], np.uint64))
        roots = mix64(seed + np.arange(self.trees, dtype=np.uint64))
        row_ids, leaf_ids = [], []
        for dim in np.unique(vectors.sizes):
            dim_rows = np.flatnonzero(vectors.sizes == dim)
            unit_vectors = _l2_normalize(vectors.take(dim_rows))
            for root in roots:
                rows, nodes = self._descend(unit_vectors, root, depth)
                row_ids.append(dim_rows[rows])
                leaf_ids.append(nodes.view(np.int64))
        row_ids = np.concatenate(row_ids)
        order = np.argsort(row_ids, kind="stable")
        return Ragged(
            np.concatenate(leaf_ids)[order], sizes_to_offsets(np.bincount(row_ids))
        )

    def _descend(
        self, unit_vectors: np.ndarray, root: np.uint64, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        margin = self.spill * math.sqrt(2 - 2 * self.min_cosine) * _UNIFORM_BYTE_STDDEV
        dim = unit_vectors.shape[1]
        salts = np.arange(2, 2 + math.ceil(dim / 8), dtype=np.uint64)
        rows = np.arange(len(unit_vectors))
        nodes = np.full(len(unit_vectors), root)
        for _ in range(depth):
            normals = (
                mix64(nodes[:, None] + salts).astype("<u8").view(np.int8)[:, :dim] + 0.5
            )
            projections = np.einsum("ij,ij->i", unit_vectors[rows], normals)
            below = projections < margin
            above = projections >= -margin
            rows = np.concatenate([rows[below], rows[above]])
            nodes = mix64(np.concatenate([nodes[below], nodes[above] + np.uint64(1)]))
        return rows, nodes

    def may_link(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of a tile's candidate pairs, allowing for worst-case quantization error."""
        sketches = Ragged.from_binary(tile["sketch"], np.int8).values.reshape(
            len(tile), -1
        )
        norms = np.linalg.norm(sketches, axis=1, keepdims=True)
        angle_error = math.asin(min(1, math.sqrt(sketches.shape[1]) / 2 / norms.min()))
        max_angle = min(math.acos(self.min_cosine) + 2 * angle_error, math.pi)
        return _meets_cosine_threshold(sketches / norms, math.cos(max_angle) - 1e-9)

    def linked(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of a tile's verified pairs, keeping each only in its first shared leaf."""
        unit_vectors = _l2_normalize(Ragged.from_lists(tile["vector"]))
        return deduplicate_tile_pairs(
            tile, _meets_cosine_threshold(unit_vectors, self.min_cosine)
        )


def _meets_cosine_threshold(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    is_similar = np.triu(unit_vectors @ unit_vectors.T >= min_cosine)
    return is_similar | is_similar.T


def _quantize_vectors(vectors: Ragged) -> pa.Array:
    """Quantize each vector to int8, scaling its largest absolute component to 127."""
    values = vectors.values.astype(np.float64)
    max_abs = np.maximum.reduceat(np.abs(values), vectors.firsts).repeat(vectors.sizes)
    return vectors.with_values(
        np.rint(values / max_abs * 127).astype(np.int8)
    ).to_binary()


def _l2_normalize(vectors: Ragged) -> np.ndarray:
    matrix = vectors.values.astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cluster_by_cosine(
    embeddings: DataFrame,
    config: ForestConfig = ForestConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scope_col: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` is the number of other vectors that match by double-precision cosine similarity.
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags that vector.
    Vectors are compared only if they have the same dimension and, if set, ``scope_col`` value.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite component or
    a null scope. Rows with a null id are dropped. Rows are deduplicated by id, with conflicts
    resolved by hash. Other columns are ignored, and empty input gives empty output.
    """
    vectors = _with_vector_digest(embeddings, id_col, vector_col, scope_col)
    with ScratchSpace() as scratch:
        members = group_exact_duplicates(vectors.drop("vector"), scratch)
        representatives = members.where("id = representative AND digest IS NOT NULL")
        max_scope_rows = (
            representatives.groupBy("scope").count().agg(F.max("count")).first()[0]
        )
        depth = config.depth(max_scope_rows or 0)

        def index_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for rows in slice_by_size(batch.value_lengths(), _SLICE_COMPONENTS):
                    chunk = Ragged.from_lists(batch[rows])
                    fields = [
                        config.leaves(chunk, depth).to_lists(),
                        _quantize_vectors(chunk),
                    ]
                    yield pa.StructArray.from_arrays(fields, ["leaves", "sketch"])

        # The chosen digest is the minimum for its id, so <= acts as an equality filter. Keeping
        # the digest out of the join key lets the join and the deduplication share one shuffle.
        deduped_df = (
            vectors.join(
                representatives.selectExpr("id", "copies", "digest AS chosen"), "id"
            )
            .where("digest <= chosen")
            .dropDuplicates(["id"])
            .withColumn(
                "found",
                F.arrow_udf(index_vectors, "leaves array<long>, sketch binary")(
                    "vector"
                ),
            )
        )
        cells = F.expr("transform(found.leaves, leaf -> leaf ^ scope) AS cells")
        indexed_df = deduped_df.select("id", "copies", "vector", "found.sketch", cells)
        indexed_df = scratch.table(indexed_df, "placed")
        candidate_pairs = _compare_in_leaves(
            indexed_df, ["sketch"], config.may_link, scratch
        )
        candidate_ids = broadcast_if_small(
            scratch.table(candidate_pairs.select("id").distinct(), "suspects")
        )
        indexed_df = scratch.table(indexed_df.join(candidate_ids, "id"), "placed")
        edges = _compare_in_leaves(
            indexed_df, ["vector", "cells"], config.linked, scratch
        )
        edges = scratch.table(edges, "links")
        result = with_components(members, edges, scratch).select(
            F.col("id").alias(id_col),
            "n_links",
            "component_id",
            (F.col("id") == F.col("component_id")).alias("kept"),
        )
        return materialize(result, "cosine-groups")


def _compare_in_leaves(
    indexed_df: DataFrame,
    payload_cols: list[str],
    compare: Comparison,
    scratch: ScratchSpace,
) -> DataFrame:
    exploded_df = indexed_df.select(
        "id", "copies", *payload_cols, F.explode("cells").alias("cell")
    )
    return link_tiles(assign_tiles(exploded_df, scratch), compare)


def _with_vector_digest(
    embeddings: DataFrame, id_col: str, vector_col: str, scope_col: str | None
) -> DataFrame:
    """Compute each row's ``scope`` hash and 96-bit ``digest`` (null if the row cannot match)."""
    vector = F.col(vector_col)
    scope = F.col(scope_col) if scope_col else F.lit(0)
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_valid = (
        scope.isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    digest = F.struct(
        F.xxhash64(scope, vector).alias("high"), F.hash(scope, vector).alias("low")
    )
    return embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(is_valid, digest).alias("digest"),
        F.xxhash64(scope, F.size(vector)).alias("scope"),
        vector.alias("vector"),
    )
