"""Test sampled segmentations against exhaustive enumeration and encode/decode round trips."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hazecast.llm import queries
from hazecast.llm.piece_lattice import Vocabulary
from hazecast.llm.piece_sampling import (
    decode_pieces,
    sample_batch,
    sample_segmentations,
)
from hazecast.llm.ragged import Ragged
from tests.llm.corpora import make_documents, random_text, table, with_clashing_columns


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(
        queries.resolve_tokenizer_path("piece_bpe_32k.model"), sharpness=0.1
    )


def sampled(
    vocabulary: Vocabulary, texts: list, samples: int, first_seed: int = 0
) -> list:
    seeds = pa.array(np.arange(len(texts)) + first_seed)
    return sample_batch(
        pa.array(texts, pa.string()), seeds, vocabulary, samples
    ).to_pylist()


def segmentation_probabilities(
    model, vocabulary: Vocabulary, text: str
) -> dict[tuple, float]:
    def enumerate_segmentations(suffix: str) -> list[tuple]:
        pieces = [
            (model.piece_to_id(suffix[:end]), end) for end in range(1, len(suffix) + 1)
        ]
        known = [(piece, end) for piece, end in pieces if piece != model.unk_id()]
        results = [
            (piece, *tail)
            for piece, end in known
            for tail in enumerate_segmentations(suffix[end:])
        ]
        return results if suffix else [()]

    segmentations = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = np.exp([vocabulary.scores[list(ids)].sum() for ids in segmentations])
    return dict(zip(segmentations, weights / weights.sum(), strict=True))


def test_large_sample_returns_every_segmentation_once(model, vocabulary):
    expected = segmentation_probabilities(model, vocabulary, "then it")
    (actual,) = sampled(vocabulary, ["then it"], len(expected) + 5)
    assert len(actual) == len(expected) > 30
    probabilities = {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in actual
    }
    assert probabilities == pytest.approx(expected)
    assert {row["log_inclusion"] for row in actual} == {0}


def test_samples_without_replacement_with_unbiased_weights(model, vocabulary):
    probabilities = segmentation_probabilities(model, vocabulary, "to a")
    num_trials = 20_000
    trials = sampled(vocabulary, ["to a"] * num_trials, 3)
    pair_counts = Counter(
        (tuple(rows[0]["ids"]), tuple(rows[1]["ids"])) for rows in trials
    )
    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = num_trials * p * q / (1 - p) * (first != second)
            assert abs(pair_counts[first, second] - expected) <= 4.5 * math.sqrt(
                expected
            )
    estimates = Counter()
    for row in (row for rows in trials for row in rows):
        weight = math.exp(row["log_probability"] - row["log_inclusion"])
        estimates[tuple(row["ids"])] += weight / num_trials
    assert estimates == pytest.approx(probabilities, rel=0.08)


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.none() | st.text() | st.text(" \nthe▁é語"), min_size=1, max_size=4
    )
)
def test_samples_round_trip_and_are_independent_of_batching(vocabulary, texts):
    batched = sampled(vocabulary, texts, 3)
    assert all(row["round_trip"] for rows in batched for row in rows)
    assert all(
        len({tuple(row["ids"]) for row in rows}) == len(rows) for rows in batched
    )
    (unbatched,) = sampled(vocabulary, texts[-1:], 3, first_seed=len(texts) - 1)
    assert [row["ids"] for row in unbatched] == [row["ids"] for row in batched[-1]]


def test_decoding_matches_sentencepiece_on_edge_cases(spark, model, vocabulary):
    duplicate_text = random_text(1, 50)
    rows = [
        (0, None),
        (1, ""),
        (2, "  two\n😀𓀀"),
        (3, random_text(0, 200_000)),
        (4, "а" * 50_000),
    ]
    rows += [
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (None, duplicate_text),
    ]
    samples = sample_segmentations(
        F.col("text"), F.col("doc_id"), vocabulary, samples=2
    )
    corpus = with_clashing_columns(make_documents(spark, rows))
    encoded = corpus.select("doc_id", "text", F.inline(samples))
    actual = encoded.withColumn(
        "decoded", decode_pieces(F.col("ids"), vocabulary)
    ).collect()
    assert len(actual) == 2 * len(rows) - 2
    assert all(
        row.decoded == model.decode(row.ids) == (row.text or "")
        for row in actual
        if row.ids
    )
    assert len({tuple(row.ids) for row in actual if row.text == duplicate_text}) == 6
    assert make_documents(spark, []).select(samples).collect() == []


def test_decode_handles_null_empty_and_invalid_ids(spark, model, vocabulary):
    word_id = model.piece_to_id("▁world")
    lead_byte_id = model.piece_to_id("<0xC3>")
    mixed_ids = [1, word_id, None, -4, 10**6, lead_byte_id]
    df = table(spark, "ids array<int>", [[None], [[]], [mixed_ids]])
    actual = df.select(decode_pieces(F.col("ids"), vocabulary)).collect()
    assert [text for (text,) in actual] == [None, "", "world\ufffd"]


def test_query_returns_three_distinct_segmentations_per_document(spark, tiny_data):
    result = queries.sampled_segmentations(spark, tiny_data)
    per_document = (
        result.where("round_trip").groupBy("doc_id").agg(F.count_distinct("ids"))
    )
    assert [count for _, count in per_document.collect()] == [3] * 200


def test_long_unbroken_text_probabilities_match_forward_algorithm(vocabulary):
    text, scores = "the" * 1000, {}
    all_ids = np.arange(len(vocabulary.scores))
    prefixed_ids = Ragged.from_rows(
        [[vocabulary.byte_ids[0], piece] for piece in all_ids], np.int64
    )
    for piece, piece_bytes in enumerate(vocabulary.decode(prefixed_ids).to_pylist()):
        if piece not in vocabulary.byte_ids:
            scores[piece_bytes[1:].decode()] = vocabulary.scores[piece]
    prefixed_text = vocabulary.prefix + text
    log_alphas = [0.0]
    for end in range(1, len(prefixed_text) + 1):
        starts = [
            start
            for start in range(max(end - 20, 0), end)
            if prefixed_text[start:end] in scores
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [log_alphas[i] + scores[prefixed_text[i:end]] for i in starts]
            )
        )
    (samples,) = sampled(vocabulary, [text], 3)
    for sample in samples:
        expected = vocabulary.scores[sample["ids"]].sum() - log_alphas[-1]
        assert sample["log_probability"] == pytest.approx(expected, abs=1e-6)
