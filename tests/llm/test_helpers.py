"""Test ragged arrays, word hashes, tiles and connected components against plain Python."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.llm.components import connected_components
from hazecast.llm.frames import ScratchSpace, map_groups, slice_by_size
from hazecast.llm.ragged import Ragged
from hazecast.llm.tiles import BLOCK_ROWS, assign_tiles
from hazecast.llm.words import hash_ngrams, hash_words
from tests.llm.corpora import brute_force_components, table


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=8), max_size=6))
def test_distinct_values_and_overlaps(rows):
    sets, counts = Ragged.from_rows(
        [np.array(row, int) for row in rows], int
    ).distinct()
    assert [row.tolist() for row in sets] == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        row.count(value) for row in rows for value in sorted(set(row))
    ]
    for first, second in combinations(range(len(rows)), 2):
        assert sets.overlaps()[first, second] == len(
            set(rows[first]) & set(rows[second])
        )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abé \t\n\v\x00\x1c\xa0"), max_size=6),
    st.integers(1, 4),
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, length):
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        starts = range(max(len(words) - length + 1, bool(words)))
        expected.append([tuple(words[start : start + length]) for start in starts])
    hashed = hash_ngrams(
        hash_words(pa.array(["skipped", *texts], pa.string())[1:]), length
    )
    assert hashed.sizes.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashed.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_slices_cover_all_rows_and_stay_near_size_limit():
    sizes = [3, None, 40, 2, 2, 9, 9, 1]
    parts = [sizes[rows] for rows in slice_by_size(pa.array(sizes), 10)]
    assert sum(parts, []) == sizes
    assert all(sum(filter(None, part[1:])) < 10 for part in parts)


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    df = spark.range(5000).selectExpr("if(id < 3000, 0, id % 600) AS key")
    sizes = map_groups(
        df, ["key"], lambda group: {"size": np.array([len(group)])}, "size long"
    )
    assert sorted(sizes.toArrow()["size"].to_pylist()) == sorted(
        Counter(0 if row_id < 3000 else row_id % 600 for row_id in range(5000)).values()
    )


def test_tiles_are_bounded_and_cover_each_unresolved_pair_once(spark):
    df = spark.range(3001).selectExpr("id", "id DIV 3000 AS cell")
    with ScratchSpace() as scratch:
        tiles = assign_tiles(df, scratch, settled=F.col("id") >= 1200).toPandas()
    pair_counts = np.zeros((3000, 3000), int)
    for (low, high), tile in tiles.groupby(["low", "high"]):
        assert len(tile) < 2.2 * BLOCK_ROWS
        blocks = tile.block.to_numpy()
        pair_counts[np.ix_(tile.id, tile.id)] += (blocks[:, None] != blocks) | (
            low == high
        )
    assert (pair_counts[:1200] == 1).all() and not pair_counts[1200:, 1200:].any()


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    with ScratchSpace() as scratch:
        actual = dict(
            connected_components(
                table(spark, "a long, b long", edges), scratch
            ).collect()
        )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert actual == {
        node: root for node, (_, root) in expected.items() if node != root
    }
