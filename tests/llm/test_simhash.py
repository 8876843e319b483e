"""Test SimHash against a bitwise reference, and block-table clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazecast.llm import tiles
from hazecast.llm.simhash import (
    cluster_by_hamming_distance,
    hamming_similarity,
    simhash,
    build_table_masks,
)
from hazecast.llm.words import mix64, hash_ngrams, hash_words
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    brute_force_components,
    random_text,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return int(np.uint64(bits).view(np.int64))


def reference_simhash(text: str | None) -> int:
    term_counts = Counter(
        mix64(
            hash_ngrams(hash_words(pa.array([(text or "").lower()])), 2).values
        ).tolist()
    )
    votes = [
        sum(
            count.bit_length() * (1 if term >> bit & 1 else -1)
            for term, count in term_counts.items()
        )
        for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_simhash_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        " ",
        "word",
        "A b c",
        "a B\nc",
        "ab " * 9 + "c",
        random_text(1, 300),
        "é " * 10**6,
    ]
    actual = (
        make_documents(spark, enumerate(texts))
        .select("doc_id", simhash(F.col("text")))
        .collect()
    )
    assert dict(actual) == {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    assert dict(actual)[0] == 0 and dict(actual)[4] == dict(actual)[5]


def test_similarity_decreases_with_more_edits(spark):
    pairs = [
        (
            edits,
            random_text(seed, 400),
            replace_random_words(random_text(seed, 400), seed, edits),
        )
        for seed in range(20)
        for edits in (0, 4, 80, 400)
    ]
    similarity = hamming_similarity(simhash(F.col("a")), simhash(F.col("b")))
    means_df = (
        table(spark, "edits int, a string, b string", pairs)
        .groupBy("edits")
        .agg(F.avg(similarity))
    )
    identical, few_edits, many_edits, unrelated = (
        mean for _, mean in sorted(means_df.collect())
    )
    assert identical == 1 and few_edits > 0.9 > many_edits > 0.6 > unrelated > 0.4


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (6, 7)])
def test_every_pair_within_radius_is_found_once(spark, monkeypatch, radius, blocks):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 32)
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        doc_id: rng.choice([centers[0], rng.choice(centers)])
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        for doc_id in range(500)
    }
    distances = {
        (a, b): (fingerprints[a] ^ fingerprints[b]).bit_count()
        for a, b in combinations(fingerprints, 2)
    }
    pairs = [pair for pair, distance in distances.items() if distance <= radius]
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()]
    rows += [rows[0], (None, rows[0][1]), (500, None), (501, None)]
    clusters_df = cluster_by_hamming_distance(
        with_clashing_columns(table(spark, SCHEMA, rows)), radius, blocks
    )
    expected = brute_force_components(range(502), pairs)
    assert sorted(map(tuple, clusters_df.collect())) == [
        (key, *row) for key, row in expected.items()
    ]


def test_empty_input_and_too_few_blocks(spark):
    empty_df = make_documents(spark, []).select(
        "doc_id", simhash(F.col("text")).alias("fingerprint")
    )
    assert cluster_by_hamming_distance(empty_df).collect() == []
    with pytest.raises(ValueError, match="more than the radius"):
        build_table_masks(radius=3, blocks=3)
