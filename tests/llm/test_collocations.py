"""Tests for the word graph and collocation mining against brute-force and SQL references."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazecast.llm import queries, queries_sql, word_graph
from hazecast.llm.collocations import CollocationConfig, split_score, mine_collocations
from hazecast.llm.frames import ScratchSpace
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    random_text,
    run_corpus_sql,
    table,
    with_clashing_columns,
)


def brute_force_ngram_counts(rows, max_words: int) -> Counter:
    counts = Counter()
    for scope, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[scope or "", tuple(words[start:end])] += 1
    return counts


def brute_force_collocations(rows, config: CollocationConfig) -> list[tuple]:
    counts = brute_force_ngram_counts(rows, config.max_words)
    frequent = {
        key: count for key, count in counts.items() if count >= config.min_count
    }
    candidates = {
        key: count for key, count in frequent.items() if len(key[1]) >= config.min_words
    }
    fragments = {
        (scope, subphrase)
        for (scope, words), phrase_count in candidates.items()
        for subphrase in (
            words[i:j] for i in range(len(words)) for j in range(i + 1, len(words) + 1)
        )
        if subphrase != words
        and 100 * phrase_count >= config.fragment_percent * counts[scope, subphrase]
    }
    scored = []
    for scope, words in candidates.keys() - fragments:
        count = counts[scope, words]
        splits = [
            (counts[scope, words[:k]], counts[scope, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
        )
        score = 10**6 * count * count // (left * right)
        scored.append(
            (scope, " ".join(words), count, left, right, counts[scope, ()], score)
        )
    ranks, results = Counter(), []
    for scope, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[scope] += 1
        if ranks[scope] <= config.top:
            results.append((scope, ranks[scope], *rest))
    return sorted(results)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    tokens = [
        *random_text(0, 25).split(),
        "The",
        "THE",
        "É",
        "é",
        "😀",
        "\uffee",
        "a\0b",
        "x\u00a0y",
    ]
    tokens += [
        "new york",
        "in spite of",
        "by and large of course",
        *".,;:!?\n\x0b\x0c\r\t",
    ]
    scopes = ["en", "en", "de", None, "", "two words\n%+"]
    random_rows = [
        (rng.choice(scopes), " ".join(rng.choices(tokens, k=60))) for _ in range(150)
    ]
    edge_cases = [
        ("en", None),
        ("en", ""),
        ("blank", " .. \n"),
        ("lone", "word"),
        ("en", "ha " * 30),
    ]
    return (
        random_rows
        + edge_cases
        + [("en", random_text(1, 40))] * 4
        + [("de", random_text(2, 50_000))]
    )


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(2, 3, 3, 50, 2000),
        CollocationConfig(2, 2, 4, 50, 7),
        CollocationConfig(3, 5, 2, 100, 30),
    ],
)
def test_collocations_match_brute_force_on_edge_cases(spark, rows, mining):
    df = with_clashing_columns(
        table(spark, "lang string, text string", rows)
    ).repartition(3)
    actual_df = mine_collocations(df, mining, F.col("lang"))
    assert sorted(map(tuple, actual_df.collect())) == brute_force_collocations(
        rows, mining
    )


def test_ngram_counts_of_all_lengths_are_independent_of_partitioning(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(word_graph, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(word_graph, "MERGE_PARCELS", 2)
    df = table(spark, "lang string, text string", rows).fillna("").repartition(5)
    actual = word_graph.count_phrases(df, F.col("text"), F.col("lang"), 3, 1).collect()
    expected = brute_force_ngram_counts(rows, 3)
    assert sorted(map(tuple, actual)) == sorted(
        (scope, " ".join(words), len(words), count)
        for (scope, words), count in expected.items()
    )


def test_unary_paths_end_at_branches_and_segment_boundaries(spark):
    passage = " ".join(f"w{i}" for i in range(100))
    texts = [passage, "a b c d e", "a b c d f", "p q r s", "q r", "o o o o o"] * 2
    counts_df = word_graph.count_phrases(
        make_documents(spark, enumerate(texts)), F.col("text"), F.lit("en"), 3, 2
    )
    with ScratchSpace() as scratch:
        graph = word_graph.compact(scratch.table(counts_df, "counts"), 3, scratch)
        paths = dict(graph.paths.select("phrase", "count").collect())
        nodes = {row.phrase for row in graph.shorter.where("length = 2").collect()}
    branches = {"a b c d": 4, "c d e": 2, "c d f": 2}
    assert paths == {passage: 2, "p q r": 2, "q r s": 2, "o o o": 6} | branches
    assert nodes == {
        "w0 w1",
        "w98 w99",
        "a b",
        "c d",
        "d e",
        "d f",
        "p q",
        "q r",
        "r s",
        "o o",
    }


def test_drops_fragment_when_longer_phrase_has_exactly_half_its_count(spark):
    texts = ["a b c"] * 2 + ["a b"] * 2 + ["b c"] * 3
    actual_df = mine_collocations(
        make_documents(spark, enumerate(texts)), CollocationConfig(min_count=2)
    )
    assert {row.phrase for row in actual_df.collect()} == {"a b c", "b c"}


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**12, 6 * 10**12, 6 * 10**12),
        (10, 10**15, 11),
    ]
    scores_df = table(spark, "a long, l long, r long", counts).select(
        split_score("a", "l", "r")
    )
    assert [score for (score,) in scores_df.collect()] == [999_999, 250_000, 0]


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_corpus_without_words_yields_no_collocations(spark, texts):
    assert mine_collocations(make_documents(spark, enumerate(texts))).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    expected = run_corpus_sql(queries_sql.LANGUAGE_COLLOCATIONS, small_data)
    assert_same_rows(
        queries.language_collocations(spark, small_data).toArrow(), expected
    )
