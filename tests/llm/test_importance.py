"""Test importance resampling against zlib, a brute-force implementation and SQL."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.llm import queries, queries_sql
from hazecast.llm.crc_matrices import crc32
from hazecast.llm.importance import (
    ResamplingConfig,
    HashedNgrams,
    select_sampled_documents,
    resample,
)
from hazecast.llm.ragged import Ragged
from hazecast.llm.ranking import with_global_rank
from hazecast.runtime import session_setting
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
)


def compute_checksums(strings: list[bytes]) -> list[int]:
    return crc32(Ragged.from_binary(pa.array(strings, pa.binary()))).tolist()


@settings(deadline=None)
@given(st.lists(st.binary(max_size=200)))
def test_checksums_match_zlib(strings):
    assert compute_checksums(strings) == list(map(zlib.crc32, strings))


def test_checksums_match_zlib_at_segment_boundaries():
    strings = [random.Random(size).randbytes(size) for size in (*range(260), 100_001)]
    assert compute_checksums(strings) == list(map(zlib.crc32, strings))


def brute_force_importance(
    rows, targets, features: HashedNgrams, config: ResamplingConfig
) -> list[tuple]:
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def get_buckets(text):
        words = tokenize(text)
        return [
            zlib.crc32(b" ".join(words[start : start + length])) % features.buckets
            for length in range(features.min_words, features.max_words + 1)
            for start in range(len(words) - length + 1)
        ]

    source = Counter(bucket for _, text in rows for bucket in get_buckets(text))
    target = Counter(bucket for text in targets for bucket in get_buckets(text))
    source_total, target_total = (
        counts.total() + features.buckets for counts in (source, target)
    )
    results = []
    for doc_id, text in rows:
        buckets = get_buckets(text)
        ratios = [
            (target[b] + 1) * source_total / ((source[b] + 1) * target_total)
            for b in buckets
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        score = None if doc_id is None else weight + gumbel_noise
        results.append([doc_id, len(tokenize(text)), len(ratios), weight, score, None])
    eligible = [
        row for row in results if row[0] is not None and row[1] >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(
        eligible[: len(eligible) * config.percent // 100], start=1
    ):
        row[5] = rank
    return list(map(tuple, results))


@pytest.mark.parametrize(
    ("features", "targets"),
    [
        (HashedNgrams(1, 1, 10_000), [random_text(3, 30), None, "Ärger ÄRGER", ""]),
        (HashedNgrams(2, 3, 97), [random_text(4, 30), random_text(4, 30)]),
        (HashedNgrams(1, 2, 1), []),
    ],
)
def test_edge_cases_match_brute_force(spark, features, targets):
    rows = [(doc_id, random_text(doc_id, doc_id % 40)) for doc_id in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (202, "?! _"),
        (None, random_text(3, 30)),
        (-5, random_text(3, 30)),
    ]
    rows += [(203, "ÄRGER,ärger\0A_b-C d 42 日本語")] * 2
    rows += [(204, random_text(1, 60_000)), (205, f"one {'x' * 70_000} two three four")]
    config = ResamplingConfig(percent=60, min_words=5, seed=7)
    df = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "weight", F.lit("own")
    )
    actual = resample(
        df.repartition(3), make_documents(spark, enumerate(targets)), features, config
    )
    expected = brute_force_importance(rows, targets, features, config)
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_resampling_favours_documents_similar_to_target(spark):
    def make_topic_text(topic: int, seed: int) -> str:
        return " ".join(
            random.Random(seed).choices(random_text(topic, 50).split(), k=30)
        )

    corpus = make_documents(
        spark, [(i, make_topic_text(i % 10, i)) for i in range(200)]
    )
    ranks = resample(
        corpus,
        make_documents(spark, [(i, make_topic_text(3, -i)) for i in range(1, 20)]),
    )
    sampled_rows = select_sampled_documents(
        with_clashing_columns(corpus), ranks
    ).collect()
    assert sorted(row.doc_id for row in sampled_rows) == list(range(3, 200, 10))
    assert {row["rank"] for row in sampled_rows} == {"own"}


def test_global_rank_spans_range_partitions_and_breaks_ties_by_id(spark):
    df = spark.range(3000, numPartitions=3).withColumn("score", F.col("id") % 3)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        ranked = with_global_rank(df, [F.desc("score"), F.asc("id")])
    assert len(ranked.inputFiles()) > 3
    expected = sorted(range(3000), key=lambda row_id: (-(row_id % 3), row_id))
    assert sorted((row["rank"], row.id) for row in ranked.collect()) == [
        *enumerate(expected, 1)
    ]


def test_empty_input(spark):
    assert (
        resample(
            make_documents(spark, []), make_documents(spark, [(1, "a target")])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_data):
    expected = run_corpus_sql(queries_sql.IMPORTANCE_SAMPLE, small_data)
    assert_same_rows(queries.importance_sample(spark, small_data).toArrow(), expected)
