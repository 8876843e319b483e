"""Size-balanced sharding over a fixed set of virtual slots, using only DataFrame operations.

Each record is hashed to a slot, and a small, versioned shard map assigns each slot to a shard.
Rebalancing updates the map, so only the records in reassigned slots have to move.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import temp_column_name
from hazecast.sources.snapshots import SnapshotTable

# Per-record storage overhead in bytes, in addition to the text.
RECORD_OVERHEAD = 16
# Capping the slot count bounds everything that this module collects or broadcasts.
MAX_SLOTS = 1 << 16
# Each slot is split into this many stripes, whose rows are numbered independently.
_NUM_STRIPES = 16


@dataclass(frozen=True)
class ShardMap:
    """A slot-to-shard mapping in which slot ``i`` belongs to shard ``slot_shards[i]``.

    Records are hashed by text, so duplicates land in the same shard. Records whose text hash is in
    ``spread_texts`` are hashed by ID instead.
    """

    shards: int
    slot_shards: tuple[int, ...]
    spread_texts: tuple[int, ...]


class ShardMapStore:
    """Versioned shard map storage under ``path``. Versions are immutable and written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "shards int, slot_shards array<int>, spread_texts array<bigint>"
        self._table = SnapshotTable(spark, path, schema)

    def load(self, version: int | None = None) -> ShardMap | None:
        """Load a version (1-based, latest by default), or return None if none was published."""
        row = self._table.read(version).first()
        return row and ShardMap(
            row.shards, tuple(row.slot_shards), tuple(row.spread_texts)
        )

    def publish(self, shard_map: ShardMap) -> int:
        """Store ``shard_map`` as the next version and return its version number."""
        shard_map_df = self._table.spark.range(0, 1, numPartitions=1).select(
            F.lit(shard_map.shards).alias("shards"),
            _array_literal(shard_map.slot_shards, "int").alias("slot_shards"),
            _array_literal(shard_map.spread_texts, "bigint").alias("spread_texts"),
        )
        self._table.update(lambda _: shard_map_df)
        return self._table.commits.latest()


def with_size_and_hash(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``size`` and ``text_hash`` columns used for sharding.

    The size is the text's length in UTF-8 bytes (0 if null) plus ``RECORD_OVERHEAD``. Planning
    needs only these two columns and the ID, so it can run on a table without the text column.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_OVERHEAD
    return documents.withColumns({"size": size, "text_hash": F.xxhash64(text_col)})


def plan_shards(
    records: DataFrame,
    shards: int,
    slots: int = 4096,
    id_col: str = "doc_id",
    spread_oversized: bool = False,
) -> ShardMap:
    """Build the initial shard map for ``records``. Empty input gives a round-robin assignment."""
    unassigned = ShardMap(shards, (shards,) * slots, ())
    return rebalance(
        records, unassigned, shards, id_col=id_col, spread_oversized=spread_oversized
    )


def rebalance(
    records: DataFrame,
    current_map: ShardMap,
    shards: int,
    tolerance: float = 0.01,
    id_col: str = "doc_id",
    spread_oversized: bool = False,
) -> ShardMap:
    """Rebalance a shard map after data growth or a shard count change, with little data movement.

    Shards that exceed the mean size by more than ``tolerance`` release slots until they reach the
    mean. Those slots, and the slots of removed shards, are assigned to the least-loaded shards,
    largest slot first. Ties are broken by fewest slots, then by lowest shard number.

    Duplicate texts stay in one shard. With ``spread_oversized``, duplicate groups that are too
    large for one shard are distributed by ID instead.
    """
    slots = len(current_map.slot_shards)
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(
            f"Expected 1 <= shards <= slots <= {MAX_SLOTS}, not {shards} and {slots}."
        )
    hot_keys = _find_oversized_texts(records, shards) if spread_oversized else ()
    totals = dict(
        records.groupBy(_virtual_slot(slots, hot_keys, id_col)).sum("size").collect()
    )
    sizes = [totals.get(slot, 0) for slot in range(slots)]
    return ShardMap(
        shards,
        _rebalance_slots(sizes, current_map.slot_shards, shards, tolerance),
        hot_keys,
    )


def assign_shards(
    records: DataFrame, shard_map: ShardMap, id_col: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle.

    Every row is assigned, including duplicates and rows with a null ID or text. A text larger than
    a shard is not split. Other columns are preserved, and empty input gives empty output.
    """
    slot = _virtual_slot(len(shard_map.slot_shards), shard_map.spread_texts, id_col)
    shard = _array_literal(shard_map.slot_shards, "int")[F.col("virtual_slot")]
    return records.withColumn("virtual_slot", slot).withColumn("shard", shard)


def with_shard_position(assigned_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add or replace ``position``, each record's consecutive 0-based index within its shard.

    To avoid sorting a whole shard in one task, rows are numbered within each stripe of a slot and
    then offset by the row count of the preceding stripes. The offset table has at most
    ``MAX_SLOTS * _NUM_STRIPES`` rows.
    """
    stripe_col = temp_column_name("stripe")
    offset_col = temp_column_name("before")
    striped_df = assigned_df.withColumn(
        stripe_col,
        F.col("virtual_slot") * _NUM_STRIPES
        + F.pmod(F.hash(id_col), F.lit(_NUM_STRIPES)),
    )
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(stripe_col)
    ) - F.col("count")
    offsets_df = (
        striped_df.groupBy("shard", stripe_col)
        .count()
        .select(stripe_col, offset.alias(offset_col))
    )
    row_idx = (
        F.row_number().over(Window.partitionBy(stripe_col).orderBy(id_col, "text_hash"))
        - 1
    )
    joined_df = striped_df.join(F.broadcast(offsets_df), stripe_col)
    return joined_df.withColumn("position", F.col(offset_col) + row_idx).drop(
        stripe_col, offset_col
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot, so a slot can be read on its own.

    Nulls and all other columns are written unchanged. Empty shards get no partition directory.
    """
    sorted_df = assigned_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    return F.from_json(F.lit(str(list(values))), f"array<{element_type}>")


def _virtual_slot(slots: int, hot_keys: Sequence[int], id_col: str) -> Column:
    text_hash = F.col("text_hash")
    key = F.when(text_hash.isin(list(hot_keys)), F.xxhash64(id_col)).otherwise(
        text_hash
    )
    return F.pmod(key, F.lit(slots)).cast("int")


def _find_oversized_texts(records: DataFrame, shards: int) -> tuple[int, ...]:
    """Return the hashes of duplicated texts whose total size exceeds the mean shard size.

    There are always fewer than ``shards`` of them.
    """
    (total_size,) = records.agg(F.sum("size")).first()
    groups_df = records.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    oversized_df = groups_df.where(F.col("size") * shards > total_size).where("n > 1")
    return tuple(sorted(row.text_hash for row in oversized_df.collect()))


def _rebalance_slots(
    sizes: Sequence[int], slot_shards: Sequence[int], shards: int, tolerance: float
) -> tuple[int, ...]:
    mean_load = sum(sizes) / shards
    loads, slot_counts = [0] * shards, [0] * shards
    for size, shard in zip(sizes, slot_shards, strict=True):
        if shard < shards:
            loads[shard] += size
            slot_counts[shard] += 1
    overloaded = {
        shard for shard, load in enumerate(loads) if load > mean_load * (1 + tolerance)
    }

    unassigned_slots = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        shard = slot_shards[slot]
        if shard >= shards:
            unassigned_slots.append(slot)
        elif shard in overloaded and 0 < sizes[slot] < 2 * (loads[shard] - mean_load):
            unassigned_slots.append(slot)
            loads[shard] -= sizes[slot]
            slot_counts[shard] -= 1

    load_heap = sorted(zip(loads, slot_counts, range(shards), strict=True))
    new_slot_shards = list(slot_shards)
    for slot in unassigned_slots:
        load, slot_count, new_slot_shards[slot] = load_heap[0]
        heapq.heapreplace(
            load_heap, (load + sizes[slot], slot_count + 1, new_slot_shards[slot])
        )
    return tuple(new_slot_shards)
