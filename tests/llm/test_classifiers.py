"""Tests for the quality and toxicity classifiers. The toxic and garbled texts are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazecast.llm import queries
from hazecast.llm.fitting import (
    SamplingConfig,
    fit_per_partition,
    load_weights,
    save_weights,
)
from hazecast.llm.gru import ForwardPass, init_parameters
from hazecast.llm.quality import (
    FtrlConfig,
    fit_quality_classifier,
    extract_hashed_features,
    quality_score,
)
from hazecast.llm.toxicity import (
    NetworkConfig,
    get_embedding_indices,
    fit_toxicity,
    score_texts,
    toxicity_score,
)
from tests.llm.corpora import (
    make_documents,
    random_text,
    table,
    with_clashing_columns,
    random_words,
)

INSULTS = ["zorkhead", "zorkface", "zorkbrain", "zorkmouth"]
VOCABULARY = random_words(0, 400)


def random_vocabulary_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


@pytest.fixture(scope="module")
def toxicity_model():
    labels = np.arange(400) % 5 == 0
    texts = [
        f"{random_vocabulary_text(seed, seed)} {INSULTS[seed % 4] * bool(is_toxic)} {random_vocabulary_text(1000 + seed, 30)}"
        for seed, is_toxic in enumerate(labels)
    ]
    return NetworkConfig(window_words=32, stride=24).fit(
        pa.array(texts), labels.astype(int)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: values.shape for name, values in init_parameters(3, 2, rng).items()}
    parameters = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 2, 1]
    weights = rng.normal(size=3)
    gradients, d_inputs = ForwardPass(
        parameters, inputs, mask, training=True
    ).gradients(weights)
    for values, gradient in [
        (inputs, d_inputs),
        *((parameters[k], gradients[k]) for k in shapes),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(ForwardPass(parameters, inputs, mask).logits @ weights)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_padding_does_not_change_logits():
    rng = np.random.default_rng(1)
    parameters = init_parameters(3, 4, rng)
    inputs = rng.normal(size=(6, 1, 3))
    mask = np.arange(6)[:, None] < 4
    padded = ForwardPass(parameters, inputs, mask)
    unpadded = ForwardPass(parameters, inputs[:4], mask[:4])
    assert (
        padded.logits == pytest.approx(unpadded.logits)
        and not padded.attention[4:].any()
    )


def test_scores_match_reference_forward_pass_over_all_windows(toxicity_model):
    model = toxicity_model
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def run_gru(direction: int, vectors: list) -> np.ndarray:
        state = np.zeros(model["recurrent"].shape[-1])
        outputs = []
        for vector in vectors:
            input_proj = (
                model["input"][direction] @ vector + model["gate_bias"][direction, :, 0]
            )
            input_proj, hidden_proj = np.split(input_proj, 3), np.split(
                model["recurrent"][direction] @ state, 3
            )
            update, reset = (
                sigmoid(input_proj[gate] + hidden_proj[gate]) for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            outputs.append(model["heads"][direction] @ state)
        return np.array(outputs)

    def score_window(vectors: list) -> float:
        attention_scores, token_logits = (
            run_gru(0, vectors) + run_gru(1, vectors[::-1])[::-1]
        ).T
        return sigmoid(
            np.average(token_logits, weights=np.exp(attention_scores))
            + model["bias"][0]
        )

    window_size, stride = model["windows"]
    for text in (
        random_vocabulary_text(1, 5),
        random_vocabulary_text(2, 300),
        f"{random_vocabulary_text(3, 260)} zorkhead",
    ):
        indices = get_embedding_indices(model, pa.array(text.split()))
        vectors = [
            model["embeddings"][word_indices].sum(axis=0) for word_indices in indices
        ]
        starts = [
            *range(0, len(vectors) - window_size, stride),
            max(len(vectors) - window_size, 0),
        ]
        expected = max(
            score_window(vectors[start : start + window_size]) for start in starts
        )
        assert score_texts(pa.array([text]), model) == pytest.approx(
            [expected], abs=1e-5
        )


def test_detects_single_insult_at_any_position(toxicity_model):
    positions = [*range(0, 70), 9_999, 10_000]
    clean_words = random_vocabulary_text(5, 10_000).split()
    texts = [
        " ".join([*clean_words[:pos], "ZORKHEAD!!", *clean_words[pos:]])
        for pos in positions
    ]
    scores = score_texts(pa.array([" ".join(clean_words), *texts]), toxicity_model)
    assert scores[0] < 0.3 and scores[1:].min() > 0.7


def test_character_features_generalize_to_unseen_insult(toxicity_model):
    assert (
        score_texts(
            pa.array([f"{random_vocabulary_text(1, 20)} zorkheads"]), toxicity_model
        )[0]
        > 0.7
    )


def test_out_of_vocabulary_words_have_distinct_embeddings(toxicity_model):
    unseen_words = pa.array(
        sorted({*random_words(77, 500), "qqqq", "ñandú"} - set(VOCABULARY))
    )
    indices = get_embedding_indices(toxicity_model, unseen_words)
    vectors = {
        toxicity_model["embeddings"][word_indices].sum(axis=0).tobytes()
        for word_indices in indices
    }
    assert indices.sizes.min() >= 1 and len(vectors) == len(unseen_words)


@pytest.mark.parametrize("common_words", [200, 0])
def test_toxicity_model_learns_word_order(common_words):
    """Each toxic text has a clean counterpart with the same bag of words."""
    phrases = ["zorkhead not you are", "you are zorkhead not"]
    texts = [
        f"{random_vocabulary_text(seed, 3 + seed % 7)} {phrase} {random_vocabulary_text(5000 + seed, 3 + seed % 5)}"
        for seed in range(700)
        for phrase in phrases
    ]
    labels = np.arange(len(texts)) % 2
    model = NetworkConfig(common_words=common_words).fit(
        pa.array(texts[:1000]), labels[:1000]
    )
    predicted = score_texts(pa.array(texts[1000:]), model) >= queries.TOXICITY_THRESHOLD
    assert (predicted == labels[1000:]).mean() >= 0.95


def test_ftrl_matches_published_update_rule():
    texts = pa.array(["a b a", "B!! C!!", "c a b", "a a a a"])
    labels = np.array([1, 0, 1, 0])
    ftrl = FtrlConfig(hash_bits=8, epochs=3)
    indices, values = extract_hashed_features(texts, 8, 2)
    dense = np.zeros((4, 256))
    dense[indices.owners, indices.values] = values

    def compute_weights() -> np.ndarray:
        return np.where(abs(z) <= ftrl.l1, 0, np.sign(z) * ftrl.l1 - z) / (
            (ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2
        )

    z, n, rng = np.zeros(256), np.zeros(256), np.random.default_rng(0)
    for row in np.concatenate([rng.permutation(4) for _ in range(3)]):
        gradient = (
            1 / (1 + np.exp(-compute_weights() @ dense[row])) - labels[row]
        ) * dense[row]
        z = (
            z
            + gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ftrl.alpha * compute_weights()
        )
        n = n + gradient**2
    np.testing.assert_allclose(
        ftrl.fit(texts, labels)["coefficients"], compute_weights(), atol=1e-5
    )


def test_quality_classifier_trains_across_tasks_and_survives_save_and_load(
    spark, tmp_path
):
    def make_text(seed: int) -> str:
        words = random_words(seed, 60)
        low_quality_texts = [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(words[:1] * 60),
        ]
        return " ".join(words) if seed % 2 else low_quality_texts[seed % 3]

    corpus_df = make_documents(spark, ((seed, make_text(seed)) for seed in range(700)))
    labels_df = spark.range(600).selectExpr("id AS doc_id", "id % 2 AS quality")
    save_weights(
        spark,
        fit_quality_classifier(corpus_df, labels_df, sample=SamplingConfig(300, 200)),
        str(tmp_path),
    )
    score = quality_score(F.col("text"), load_weights(spark, str(tmp_path)))
    for seed, actual in (
        corpus_df.where("doc_id >= 600").select("doc_id", score).collect()
    ):
        assert round(actual) == seed % 2


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    def collect_samples(corpus_df, sampling: SamplingConfig) -> list:
        def capture_inputs(texts, labels):
            return {"marks": labels, "texts": np.array(texts.to_pylist())}

        samples = fit_per_partition(
            corpus_df, labels_df, capture_inputs, sampling, "doc_id", "text", "mark"
        )
        return [
            (sample["marks"].tolist(), sample["texts"].tolist()) for sample in samples
        ]

    corpus_df = spark.range(500).selectExpr("id AS doc_id", "lpad(id, 10, '0') AS text")
    labels_df = spark.range(900).selectExpr("id AS doc_id", "nullif(id % 4, 3) AS mark")
    ((labels, texts),) = collect_samples(
        corpus_df.union(corpus_df), SamplingConfig(30, 60)
    )
    assert sorted(labels) == [0] * 30 + [1] * 30 and len(set(texts)) == 60
    assert collect_samples(
        corpus_df.repartition(5), SamplingConfig(30, 60, task_bytes=95)
    ) == [(labels[:10], texts[:10])]


@pytest.mark.parametrize(
    "marks", [[], [(3, 1), (3, 1)], [(0, 0), (1, 1), (2, None), (None, 1)]]
)
def test_edge_case_rows_and_degenerate_labels_yield_valid_probabilities(spark, marks):
    rows = [
        (0, None),
        (1, ""),
        (2, "..."),
        (3, "é"),
        (3, "é"),
        (None, random_text(0, 100_000)),
    ]
    corpus_df = with_clashing_columns(make_documents(spark, rows))
    labels_df = with_clashing_columns(table(spark, "doc_id long, mark int", marks))
    model = fit_toxicity(corpus_df, labels_df, NetworkConfig(steps=2), label_col="mark")
    score_cols = (
        quality_score(
            F.col("text"),
            fit_quality_classifier(corpus_df, labels_df, label_col="mark"),
        ),
        toxicity_score(F.col("text"), model),
    )
    actual = np.array(corpus_df.select(*score_cols).collect())
    assert ((0 <= actual) & (actual <= 1)).all() and not actual[:3, 1].any()
    assert actual[0] == pytest.approx(actual[1]) and actual[3] == pytest.approx(
        actual[4]
    )
    assert marks or (actual[3:] == 0.5).all()
    assert make_documents(spark, []).select(*score_cols).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "folds", "held", "threshold"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, small_data, tmp_path, query, label, folds, held, threshold
):
    labels = pd.read_parquet(f"{small_data}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == held
    )
    scored = labels.merge(query(spark, small_data).toPandas())
    assert scored.held_out.equals(is_held_out)
    assert (scored.predicted == (scored.score >= threshold)).all()
    positive_rates = scored[is_held_out].groupby(label).predicted.mean()
    assert positive_rates[0] <= 0.03 and positive_rates[1] >= 0.8

    labels.loc[is_held_out, label] = 1 - labels.loc[is_held_out, label]
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    rescored = labels.merge(query(spark, str(tmp_path)).toPandas())
    np.testing.assert_allclose(rescored.score, scored.score, atol=1e-6)
