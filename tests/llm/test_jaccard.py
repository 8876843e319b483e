"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from hazecast.llm import frames, jaccard, queries, queries_sql, tiles
from hazecast.llm.jaccard import JaccardConfig, jaccard_groups
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    brute_force_components,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
)


def expected_groups(texts: dict, config: JaccardConfig) -> dict:
    shingles, length = {}, config.shingle_words
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + length]) for start in starts}
    pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= config.percent * len(shingles[a] | shingles[b])
    ]
    groups = brute_force_components(shingles, pairs)
    return {
        doc_id: (len(shingles[doc_id]), root, degree)
        for doc_id, (degree, root) in groups.items()
    }


def make_edge_case_corpus() -> dict:
    """Build a corpus of duplicates, near-duplicates, chained edits and shared boilerplate.

    The near-duplicates fall on both sides of the similarity threshold.
    """
    rng = random.Random(0)
    base = random_text(1, 120)
    omitted_base = random_text(2, 90)
    boilerplate = random_text(3, 60)
    texts = [base] * 5 + [
        replace_random_words(base, seed, rng.randint(1, 4)) for seed in range(120)
    ]
    texts += [
        replace_random_words(omitted_base, seed, rng.randint(1, 2))
        for seed in range(80)
    ]
    texts += [
        f"{boilerplate} {random_text(100 + seed, rng.randint(1, 40))}"
        for seed in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(120)]
    texts.append(random_text(4, 100))
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], 500 + seed, 1))
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("similarity", "count_links", "broadcast_rows"),
    [
        (JaccardConfig(4, 85), False, 10**6),
        (JaccardConfig(), True, 10**6),
        (JaccardConfig(3, 90), False, 0),
    ],
)
def test_skewed_cells_match_brute_force(
    spark, monkeypatch, similarity, count_links, broadcast_rows
):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    texts = make_edge_case_corpus()
    actual = jaccard_groups(
        make_documents(spark, texts.items()), similarity, count_links
    ).collect()
    expected = expected_groups(texts, similarity)
    assert {row[0]: row[1:] for row in actual} == {
        doc_id: values[: 2 + count_links] for doc_id, values in expected.items()
    }


def test_edge_cases_and_similarity_exactly_at_threshold(spark):
    long_text = random_text(5, 150_000)
    texts = {
        1: None,
        2: "",
        3: " \n\t",
        4: "One Two",
        5: "one\vtwo ",
        6: "É x",
        7: "é x",
        8: random_text(6, 23),
        9: random_text(6, 20),
        10: random_text(7, 23),
        11: random_text(7, 19),
        12: long_text,
        2**63 - 1: replace_random_words(long_text, 0, 500),
    }
    rows = [*texts.items(), (8, texts[8]), (8, texts[8]), (None, texts[4])]
    actual = jaccard_groups(
        with_clashing_columns(make_documents(spark, rows)), JaccardConfig(4, 85), True
    )
    expected = expected_groups(texts, JaccardConfig(4, 85))
    assert sorted(map(tuple, actual.collect())) == [
        (doc_id, *row) for doc_id, row in expected.items()
    ]
    assert [expected[doc_id][1] for doc_id in (2, 3, 5, 7, 9, 11, 2**63 - 1)] == [
        2,
        3,
        4,
        7,
        8,
        11,
        12,
    ]


def test_deduplicates_rows_by_doc_id(spark):
    rows = [
        (1, random_text(1, 30)),
        (1, random_text(2, 30)),
        (2, random_text(1, 31)),
        (3, random_text(2, 31)),
    ]
    actual = sorted(
        row.component_id
        for row in jaccard_groups(make_documents(spark, rows)).collect()
    )
    assert actual in ([1, 1, 2], [1, 1, 3])


def test_tolerates_loss_of_cache_and_shuffle_output_between_steps(spark, monkeypatch):
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    write = frames.ScratchSpace.table

    def write_and_drop_executor_state(*args):
        written_df = write(*args)
        for rdd_id in spark._jsc.getPersistentRDDs():
            env.blockManager().master().removeRdd(rdd_id, True)
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        return written_df

    monkeypatch.setattr(frames.ScratchSpace, "table", write_and_drop_executor_state)
    actual = jaccard_groups(
        make_documents(
            spark,
            enumerate([random_text(1, 30), random_text(1, 31), random_text(2, 30)]),
        )
    )
    assert sorted(actual.collect()) == [(0, 26, 0), (1, 27, 0), (2, 26, 2)]


def test_empty_input(spark):
    assert jaccard_groups(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    expected = run_corpus_sql(queries_sql.SHINGLE_COMPONENTS, small_data)
    assert_same_rows(queries.shingle_components(spark, small_data).toArrow(), expected)


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    tile_row_counts = []
    link_tiles = jaccard.link_tiles
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
    monkeypatch.setattr(
        jaccard,
        "link_tiles",
        lambda df, config: tile_row_counts.append(df.count()) or link_tiles(df, config),
    )
    for num_pages in (100, 200):
        texts = {
            doc_id: f"{random_text(1000, 270)} {random_text(doc_id, 30)}"
            for doc_id in range(num_pages)
        }
        texts |= {900: f"{texts[7]} more", 901: f"{texts[8]} more"}
        groups = jaccard_groups(
            make_documents(spark, texts.items()), JaccardConfig(4, 85)
        )
        duplicates = groups.where("doc_id != component_id").select(
            "doc_id", "component_id"
        )
        assert dict(duplicates.collect()) == {900: 7, 901: 8}
    assert 0 < tile_row_counts[1] <= 2 * tile_row_counts[0]
