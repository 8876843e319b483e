"""Exact pairwise comparison within the cells of an index, using tasks of bounded size.

A cell is a set of candidate matches, such as a hash bucket or a tree leaf. Large cells are split
into blocks, and each pair of blocks is compared in one tile, so no cell is truncated and no task
holds more than two blocks. A tile emits one row per linked item rather than one per pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import ScratchSpace, broadcast_if_small, map_groups
from hazecast.llm.ragged import Ragged

BLOCK_ROWS = 512

# Returns the symmetric adjacency matrix of a tile's rows.
Comparison = Callable[[pa.RecordBatch], np.ndarray]


def block_count(weight: Column) -> Column:
    """Return an aggregate for the number of blocks needed if each row counts as ``weight`` rows."""
    return F.ceil(F.sum(weight) / BLOCK_ROWS)


def assign_tiles(
    df: DataFrame,
    scratch: ScratchSpace,
    weight: Column | float = 1.0,
    settled: Column | bool = False,
) -> DataFrame:
    """Replicate each row, keyed by ``id`` and ``cell``, to every tile in which it is compared.

    A large item counts as ``weight`` rows. Two ``settled`` rows need not be compared with each
    other. Rows with nothing to compare against are dropped before the shuffle into tiles.
    """
    weight, settled = F.lit(weight), F.lit(settled)
    cells_df = df.groupBy("cell").agg(
        F.count("*").alias("members"),
        block_count(weight * (~settled).cast("int")).alias("open_blocks"),
        block_count(weight * settled.cast("int")).alias("settled_blocks"),
    )
    cells_df = scratch.table(
        cells_df.where("members > 1 AND open_blocks > 0").drop("members"), "cells"
    )
    num_open = F.col("open_blocks")
    num_settled = F.col("settled_blocks")
    id_hash = F.xxhash64("id")
    block = F.when(settled, num_open + F.pmod(id_hash, num_settled)).otherwise(
        F.pmod(id_hash, num_open)
    )
    partners = F.sequence(
        F.lit(0), F.when(settled, num_open).otherwise(num_open + num_settled) - 1
    )
    replicated_df = df.join(broadcast_if_small(cells_df), "cell").select(
        *df.columns, block.alias("block"), F.explode(partners).alias("partner")
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_keys).drop("partner")


def link_tiles(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Compare the rows within each tile and return one row per tile and linked item.

    Each row has the item's ``id``, the ``root`` of its connected component within the tile, and
    its number of ``links``. Each link is weighted by the other item's ``copies``.
    """

    def summarize_tile(tile: pa.RecordBatch) -> dict[str, np.ndarray]:
        adjacency = compare(tile)
        np.fill_diagonal(adjacency, False)
        if tile["low"][0] != tile["high"][0]:
            blocks = tile["block"].to_numpy()
            adjacency &= blocks[:, None] != blocks
        ids = tile["id"].to_numpy()
        link_counts = adjacency @ tile["copies"].to_numpy()
        has_links = link_counts > 0
        return {
            "id": ids[has_links],
            "root": find_component_roots(ids, adjacency)[has_links],
            "links": link_counts[has_links],
        }

    return map_groups(
        tiles, ["cell", "low", "high"], summarize_tile, "id long, root long, links long"
    )


def find_component_roots(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest ID in each row's connected component within a tile."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        roots[component] = ids[component].min()
        unvisited &= ~component
    return roots


def deduplicate_tile_pairs(tile: pa.RecordBatch, pairs: np.ndarray) -> np.ndarray:
    """Keep the ``pairs`` that share no ``cells`` lower than the tile's, so each is counted once."""
    pairs = pairs & ~np.eye(len(pairs), dtype=bool)
    paired_rows = np.flatnonzero(pairs.any(axis=1))
    cells = Ragged.from_lists(tile["cells"]).take(paired_rows)
    lower_cells = cells.where(cells.values < tile["cell"][0].as_py())
    pairs[np.ix_(paired_rows, paired_rows)] &= lower_cells.overlaps() == 0
    return pairs
