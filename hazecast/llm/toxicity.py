"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows of a text.

Each word is represented by its own embedding concatenated with the sum of its character n-gram
embeddings. Attention pooling reduces a window's hidden states to one logit. A text's score is the
maximum over its windows, so abuse at the end of a long text is not diluted. Labels apply to whole
texts, so training alternates between finding each text's top-scoring window and training on it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hazecast.llm.fitting import SamplingConfig, Weights, fit_per_partition
from hazecast.llm.frames import map_texts
from hazecast.llm.gru import Adam, ForwardPass, init_parameters, sigmoid
from hazecast.llm.lexicon import (
    select_embedding_keys,
    is_word_key,
    lookup_embedding_indices,
    split_normalized_words,
)
from hazecast.llm.ragged import Ragged, run_start_mask, sizes_to_offsets
from hazecast.llm.words import mix64, hash_ngrams

_SCORING_BATCH_SIZE = 384
_TRAINING_BATCH_SIZE = 48
# Label noise rate: the probability that a text is labelled toxic for a reason not visible in its
# top-scoring window. Modelling this noise, together with weight decay on the embeddings of common
# words, keeps the model from memorising such texts.
_UNEXPLAINED = 0.05
_CONTEXT_DECAY = 2.0
# A word sums several hash buckets, so each bucket decays faster than a word's own embedding.
_BUCKET_DECAY = 8.0
_BUCKET_SPREAD = 0.05
_EMBEDDING_BATCH_SIZE = 4096


class _Windows(NamedTuple):
    """Sliding windows over the tokens of a batch of texts, ordered by text."""

    text: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def over(cls, tokens: Ragged, window_words: int, stride: int) -> "_Windows":
        """Build windows ``stride`` tokens apart, aligning each text's last window with its end."""
        lengths = tokens.sizes
        counts = (lengths > 0) + (
            np.maximum(lengths - window_words, 0) + stride - 1
        ) // stride
        text_idx = np.repeat(np.arange(len(tokens)), counts)
        size = np.minimum(lengths, window_words)[text_idx]
        offset = (
            np.arange(len(text_idx)) - sizes_to_offsets(counts)[text_idx]
        ) * stride
        return cls(
            text_idx,
            tokens.starts[text_idx] + np.minimum(offset, lengths[text_idx] - size),
            size,
        )

    def batch(
        self, tokens: Ragged, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' token IDs, shaped (step, window), and a non-padding mask."""
        steps = np.arange(self.size[indices].max())[:, None]
        mask = steps < self.size[indices]
        return tokens.values[self.first[indices] + steps * mask], mask

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the top-scoring window of each non-empty text."""
        order = np.lexsort((-scores, self.text))
        return order[run_start_mask(self.text[order])]


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture, windowing and training hyperparameters.

    Windows are ``window_words`` long and start ``stride`` words apart. Word and character
    embeddings each have ``embedding_size`` dimensions, and each GRU direction has ``units`` hidden
    units. Training runs ``rounds`` of ``steps`` batches, with the learning ``rate`` decaying
    linearly to zero.

    Character trigrams are hashed into ``buckets`` shared embeddings. In addition, the
    ``common_words`` and up to ``telling_keys`` words and n-grams that are predictive of toxicity
    get dedicated embeddings.
    """

    window_words: int = 128
    stride: int = 96
    embedding_size: int = 8
    units: int = 8
    rounds: int = 3
    steps: int = 100
    rate: float = 0.02
    seed: int = 0
    buckets: int = 4096
    common_words: int = 200
    telling_keys: int = 4000

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window_words:
            raise ValueError(
                "The stride must be positive and leave no gap between windows."
            )
        if self.buckets < 1:
            raise ValueError("The trigrams need at least one bucket.")

    def fit(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Train on labelled texts in the current process."""
        rng = np.random.default_rng(self.seed)
        tokens, vocabulary = split_normalized_words(texts)
        unique_idx = _deduplicate_by_minhash(tokens, labels)
        tokens = tokens.take(unique_idx)
        labels = labels[unique_idx]
        keys, lifts = select_embedding_keys(
            tokens, vocabulary, labels, self.common_words, self.telling_keys
        )
        decays = np.append(
            np.where(lifts, 0, _CONTEXT_DECAY), [_BUCKET_DECAY] * self.buckets
        )
        embedding_idx = lookup_embedding_indices(keys, self.buckets, vocabulary)
        lifts = np.pad(lifts, (0, self.buckets))
        windows = _Windows.over(tokens, self.window_words, self.stride)

        # Word embeddings fill the first half of the input and character embeddings the second.
        # Both are initialised from their lift, so the first selection of top windows is informed.
        is_word = np.pad(is_word_key(keys), (0, self.buckets))
        embedding_mask = np.repeat(
            np.stack([is_word, ~is_word], axis=1), self.embedding_size, axis=1
        )
        parameters = init_parameters(2 * self.embedding_size, self.units, rng)
        parameters["embeddings"] = embedding_mask * lifts[:, None] / self.embedding_size
        # Buckets decay towards random initial values, not zero, so unseen words stay distinct.
        bucket_std = _BUCKET_SPREAD if len(labels) else 0
        bucket_init = rng.normal(0, bucket_std, (self.buckets, self.embedding_size))
        parameters["embeddings"][len(keys) :, self.embedding_size :] = bucket_init
        initial_embeddings = parameters["embeddings"].copy()
        word_lifts = _embed(lifts[:, None], embedding_idx)[tokens.values, 0]
        prefix_sums = np.append(0, np.cumsum(word_lifts, dtype=np.float64))
        scores = prefix_sums[windows.first + windows.size] - prefix_sums[windows.first]

        optimizer = Adam(parameters)
        lr_schedule = np.linspace(
            self.rate, 0, self.rounds * self.steps, endpoint=False
        )
        for round_idx, round_lrs in enumerate(
            np.split(lr_schedule, self.rounds) if len(labels) else []
        ):
            if round_idx:
                scores = _compute_logits(parameters, embedding_idx, tokens, windows)
            probs = _compute_sampling_probabilities(windows, scores, labels)
            batches = rng.choice(
                len(probs), (self.steps, _TRAINING_BATCH_SIZE), p=probs
            )
            for batch_idx, lr in zip(batches, round_lrs.tolist(), strict=True):
                batch = windows.batch(tokens, batch_idx)
                gradients = _compute_gradients(
                    parameters, embedding_idx, *batch, labels[windows.text[batch_idx]]
                )
                gradients["embeddings"] *= embedding_mask
                optimizer.step(gradients, lr)
                delta = parameters["embeddings"] - initial_embeddings
                parameters["embeddings"] -= np.minimum(lr * decays, 1)[:, None] * delta
        return {
            **parameters,
            "keys": keys,
            "windows": np.array([self.window_words, self.stride]),
        }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    network: NetworkConfig = NetworkConfig(),
    rows_per_label: int = 3_000,
    sample_bytes: int = 24 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Weights:
    """Train the network in a single task, on at most ``rows_per_label`` texts per label.

    Sampling stops after the text that reaches ``sample_bytes``. Rows with a null ID or label, texts
    without words and other columns are ignored; duplicate rows and texts count once. With no
    labelled documents the network is left untrained and scores any text with words as 0.5.
    """
    sampling = SamplingConfig(rows_per_label, 2 * rows_per_label, sample_bytes)
    models = fit_per_partition(
        documents, labels, network.fit, sampling, id_col, text_col, label_col
    )
    return models[0] if models else network.fit(pa.array([], pa.string()), np.zeros(0))


def toxicity_score(text: Column, model: Weights) -> Column:
    """Return the maximum toxicity probability over all windows of a text, without truncation.

    The score depends only on the text, so duplicate rows score the same. Null texts and texts
    without words score 0.
    """
    return map_texts(text, lambda texts: pa.array(score_texts(texts, model)), "double")


def score_texts(texts: pa.Array, model: Weights) -> np.ndarray:
    """Compute ``toxicity_score`` for a batch of texts in the current process."""
    tokens, vocabulary = split_normalized_words(texts)
    windows = _Windows.over(tokens, *model["windows"])
    logits = _compute_logits(
        model, get_embedding_indices(model, vocabulary), tokens, windows
    )
    scores = np.zeros(len(texts))
    np.maximum.at(scores, windows.text, sigmoid(logits))
    return scores


def get_embedding_indices(model: Weights, vocabulary: pa.Array) -> Ragged:
    """Return, for each word, the indices of the embedding rows that sum to its input vector."""
    return lookup_embedding_indices(
        model["keys"], len(model["embeddings"]) - len(model["keys"]), vocabulary
    )


def _embed(embeddings: np.ndarray, indices: Ragged) -> np.ndarray:
    vectors = np.zeros((len(indices), embeddings.shape[1]), embeddings.dtype)
    non_empty = np.flatnonzero(indices.sizes)
    for batch_start in range(0, len(non_empty), _EMBEDDING_BATCH_SIZE):
        batch_idx = non_empty[batch_start : batch_start + _EMBEDDING_BATCH_SIZE]
        start = indices.starts[batch_idx[0]]
        stop = indices.starts[batch_idx[-1] + 1]
        rows = embeddings.take(indices.values[start:stop], axis=0)
        vectors[batch_idx] = np.add.reduceat(rows, indices.starts[batch_idx] - start)
    return vectors


def _compute_logits(
    parameters: Weights, embedding_idx: Ragged, tokens: Ragged, windows: _Windows
) -> np.ndarray:
    vectors = _embed(parameters["embeddings"], embedding_idx)
    logits = np.empty(len(windows.size))
    size_order = np.argsort(windows.size, kind="stable")
    for start in range(0, len(size_order), _SCORING_BATCH_SIZE):
        batch_idx = size_order[start : start + _SCORING_BATCH_SIZE]
        token_ids, mask = windows.batch(tokens, batch_idx)
        logits[batch_idx] = ForwardPass(
            parameters, vectors.take(token_ids, axis=0), mask
        ).logits
    return logits


def _compute_gradients(
    parameters: Weights,
    embedding_idx: Ragged,
    token_ids: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
) -> dict:
    """Compute the gradients of a batch's mean cross-entropy loss."""
    unique_ids, inverse = np.unique(token_ids.ravel(), return_inverse=True)
    word_rows = embedding_idx.take(unique_ids)
    inputs = _embed(parameters["embeddings"], word_rows)[inverse].reshape(
        *token_ids.shape, -1
    )
    forward = ForwardPass(parameters, inputs, mask, training=True)
    probs = sigmoid(forward.logits)
    d_logits = (
        probs - labels * probs / (_UNEXPLAINED + (1 - _UNEXPLAINED) * probs)
    ) / len(labels)
    gradients, d_inputs = forward.gradients(d_logits.astype(inputs.dtype))
    num_rows = len(parameters["embeddings"])
    sizes = word_rows.sizes
    word_grads = (
        np.bincount(inverse, grad) for grad in d_inputs.reshape(token_ids.size, -1).T
    )
    row_grads = [
        np.bincount(word_rows.values, grad.repeat(sizes), num_rows)
        for grad in word_grads
    ]
    gradients["embeddings"] = np.stack(row_grads, axis=1).astype(inputs.dtype)
    return gradients


def _deduplicate_by_minhash(tokens: Ragged, labels: np.ndarray) -> np.ndarray:
    """Return the index of one text per distinct label and MinHash.

    Without deduplication, every word of a heavily duplicated text would look predictive.
    """
    shingles = hash_ngrams(
        tokens.with_values(mix64(tokens.values.astype(np.uint64))), 8
    )
    non_empty = np.flatnonzero(tokens.sizes)
    minhashes = np.minimum.reduceat(shingles.values, shingles.starts[non_empty])
    return non_empty[
        np.unique(minhashes + labels[non_empty].astype(np.uint64), return_index=True)[1]
    ]


def _compute_sampling_probabilities(
    windows: _Windows, scores: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each window's probability of being sampled into a training batch.

    The probability mass is split equally between the top-scoring windows of toxic texts, all
    windows of clean texts, and the top-scoring windows of clean texts. The last group are hard
    negatives, and those with higher scores are sampled more often.
    """
    top_windows = windows.worst(scores)
    positives = top_windows[labels == 1]
    hard_negatives = top_windows[labels == 0]
    is_negative = labels[windows.text] == 0
    rank_weights = 1 / np.arange(10, 10 + len(hard_negatives))
    probs = is_negative / max(is_negative.sum(), 1)
    probs[positives] += 1 / max(len(positives), 1)
    probs[hard_negatives[np.argsort(-scores[hard_negatives], kind="stable")]] += (
        rank_weights / rank_weights.sum()
    )
    return probs / probs.sum()
