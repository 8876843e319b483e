"""Tests for shard balancing, row numbering and rebalancing."""

import zlib

import pandas as pd
import pytest

from hazecast.llm import queries
from hazecast.llm.sharding import (
    ShardMapStore,
    assign_shards,
    with_size_and_hash,
    with_shard_position,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.llm.corpora import make_documents, get_physical_plan, with_clashing_columns


@pytest.fixture(scope="module")
def records(spark):
    """Return skewed documents: a third share one text, and the rest are duplicate pairs."""
    text_expr = "if(id % 3 = 0, repeat('hot ', 40), concat(id DIV 3, repeat('é', id DIV 3 % 200)))"
    return with_size_and_hash(
        spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )


def has_contiguous_positions(rows: pd.DataFrame, position_col: str) -> bool:
    return all(
        sorted(group[position_col]) == list(range(len(group)))
        for _, group in rows.groupby("shard")
    )


def test_shards_are_balanced_and_only_hot_key_is_split(records):
    shard_map = plan_shards(records, 10, spread_oversized=True)
    numbered_df = with_shard_position(assign_shards(records, shard_map))
    assert "Python" not in get_physical_plan(numbered_df)
    rows = numbered_df.toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(10)) and sizes.max() < 1.005 * sizes.min()
    assert has_contiguous_positions(rows, "position")
    assert sorted(rows.groupby("text").shard.nunique())[-2:] == [1, 10]


def test_default_plan_colocates_duplicates_and_assigns_largest_slot_to_least_loaded_shard(
    records,
):
    rows = assign_shards(records, plan_shards(records, 10, slots=64)).toPandas()
    slots = rows.text_hash % 64
    sizes = rows.text.map(lambda text: len(text.encode()) + 16).groupby(slots).sum()
    loads, slot_to_shard = [0] * 10, {}
    for slot in sorted(sizes.index, key=lambda slot: -sizes[slot]):
        slot_to_shard[slot] = loads.index(min(loads))
        loads[slot_to_shard[slot]] += sizes[slot]
    assert list(rows.shard) == list(slots.map(slot_to_shard))
    assert set(rows.groupby("text").shard.nunique()) == {1}


@pytest.mark.parametrize(
    ("shards", "least_moved"), [(10, 0), (11, 1 / 11), (8, 2 / 10)]
)
def test_rebalance_moves_near_minimal_data(
    spark, records, tmp_path, shards, least_moved
):
    store = ShardMapStore(spark, str(tmp_path))
    assert store.load() is None
    initial_map = plan_shards(records, 10, spread_oversized=True)
    rebalanced_map = rebalance(records, initial_map, shards, spread_oversized=True)
    assert [store.publish(initial_map), store.publish(rebalanced_map)] == [1, 2]
    assert store.load(1) == initial_map
    before, after = (assign_shards(records, store.load(v)).toPandas() for v in (1, 2))
    moved_fraction = (
        before["size"][before.shard != after.shard].sum() / before["size"].sum()
    )
    sizes = after.groupby("shard")["size"].sum()
    assert (before.virtual_slot == after.virtual_slot).all()
    assert moved_fraction == pytest.approx(least_moved, abs=0.005)
    assert len(sizes) == shards and sizes.max() < 1.02 * sizes.min()


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "same"),
        (3, "same"),
        (4, "x" * 3_000_000),
    ]
    sized_df = with_size_and_hash(with_clashing_columns(make_documents(spark, rows)))
    write_shards(
        with_shard_position(assign_shards(sized_df, plan_shards(sized_df, 3))),
        f"{tmp_path}/s",
    )
    written = spark.read.parquet(f"{tmp_path}/s").toPandas()
    assert sorted(written["size"]) == [16, 16, 18, 20, 20, 3_000_016]
    assert has_contiguous_positions(written, "position") and set(written.stripe) == {
        "own"
    }


def test_empty_input_and_invalid_shard_count(spark):
    empty_df = with_size_and_hash(make_documents(spark, []))
    shard_map = plan_shards(empty_df, shards=4, slots=8)
    assert shard_map.slot_shards == (0, 1, 2, 3, 0, 1, 2, 3)
    assert with_shard_position(assign_shards(empty_df, shard_map)).collect() == []
    with pytest.raises(ValueError, match="shards <= slots"):
        plan_shards(empty_df, shards=9, slots=8)


def test_query_covers_all_documents_and_is_stable_across_runs(
    spark, small_data, tmp_path
):
    first, second = (
        queries.document_shards(spark, small_data, str(tmp_path))
        .orderBy("doc_id")
        .toPandas()
        for _ in range(2)
    )
    texts = (
        pd.read_parquet(f"{small_data}/documents.parquet").sort_values("doc_id").text
    )
    assert list(first["size"]) == [len(text.encode()) + 16 for text in texts]
    assert list(first.text_crc32) == [zlib.crc32(text.encode()) for text in texts]
    sizes = first.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 40
        and sizes.max() < 1.01 * sizes.min()
        and has_contiguous_positions(first, "slot")
    )
    assert set(first.groupby("text_crc32").shard.nunique()) == {1}
    assert first.shard.equals(second.shard) and set(second.map_version) == {2}
