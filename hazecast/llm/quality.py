"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013. Features are built from
both the words and their word shapes, so signals such as all caps, symbols, lists and repeated words
generalize to words not seen in the training data.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from hazecast.llm.fitting import SamplingConfig, Weights, fit_per_partition
from hazecast.llm.frames import map_texts, slice_texts
from hazecast.llm.gru import sigmoid
from hazecast.llm.ragged import Ragged, run_start_mask
from hazecast.llm.words import hash_strings, mix64, hash_ngrams, split_words

# L2 norm of the feature vector of a text whose n-grams are all distinct.
_FEATURE_NORM = 4.0


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings. N-grams of up to ``ngram_words`` words hash into ``2 ** hash_bits`` weights.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. The
    ``l1`` penalty keeps most weights at exactly zero.
    """

    hash_bits: int = 20
    ngram_words: int = 2
    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.2
    l2: float = 0.1
    epochs: int = 4

    def fit(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Train online, one example at a time, updating only the weights of its active features."""
        examples = []
        for rows in slice_texts(texts):
            indices, values = extract_hashed_features(
                texts[rows], self.hash_bits, self.ngram_words
            )
            examples += zip(
                indices, indices.with_values(values), labels[rows], strict=True
            )
        z, n = np.zeros((2, 1 << self.hash_bits))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                indices, values, label = examples[example_idx]
                z_prev, n_prev = z[indices], n[indices]
                weights = self._leader(z_prev, n_prev)
                gradient = (sigmoid(weights @ values) - label) * values
                n[indices] = n_new = n_prev + gradient**2
                sigma = (np.sqrt(n_new) - np.sqrt(n_prev)) / self.alpha
                z[indices] = z_prev + gradient - sigma * weights
        return {"coefficients": self._leader(z, n).astype(np.float32)}

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized, linearized loss.

        As in the paper, ``z`` sums the adjusted gradients and ``n`` sums the squared gradients.
        """
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    sample: SamplingConfig = SamplingConfig(rows_per_label=20_000, task_rows=5_000),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Weights:
    """Fit the classifier on a ``sample`` of the labeled documents.

    One model is trained per partition in parallel, and the weights are averaged. Rows with a null
    id or label are ignored, as are other columns. Duplicate rows count once, and null text is
    treated as empty. With no labeled documents all weights are zero, so every text scores 0.5.
    """
    models = fit_per_partition(
        documents, labels, config.fit, sample, id_col, text_col, label_col
    )
    coefficients = np.zeros(1 << config.hash_bits, np.float32)
    for model in models:
        coefficients += model["coefficients"] / len(models)
    return {"coefficients": coefficients, "ngram_words": np.array(config.ngram_words)}


def quality_score(text: Column, model: Weights) -> Column:
    """Return the probability that a text is high quality, scoring it without truncation.

    The score depends only on the text, so duplicate rows get the same score. Null text is treated
    as empty.
    """
    coefficients = model["coefficients"]
    ngram_words = int(model["ngram_words"])

    def score_batch(texts: pa.Array) -> pa.Array:
        indices, values = extract_hashed_features(
            texts, len(coefficients).bit_length() - 1, ngram_words
        )
        products = coefficients[indices.values] * values
        return pa.array(
            sigmoid(np.add.reduceat(products, indices.starts[:-1], dtype=np.float64))
        )

    return map_texts(text, score_batch, "double")


def extract_hashed_features(
    texts: pa.Array, hash_bits: int, ngram_words: int
) -> tuple[Ragged, np.ndarray]:
    """Convert each text to a sparse vector, returning the distinct feature indices and values.

    Values are proportional to the square root of the n-gram's relative frequency, which normalizes
    for text length. Index 0 is the intercept, and the remaining reserved indices one-hot encode the
    word count on a log2 scale.
    """
    codes, vocabulary = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(vocabulary))[codes.values]
    is_repeat = ~run_start_mask(word_hashes)
    is_repeat[codes.firsts] = False
    shape_hashes = (
        mix64(hash_strings(_get_word_shapes(vocabulary)))[codes.values] + is_repeat
    )

    num_reserved, feature_groups = 32, []
    for token_hashes in (word_hashes, shape_hashes):
        for length in range(1, ngram_words + 1):
            ngrams = hash_ngrams(codes.with_values(token_hashes), length)
            hash32 = (ngrams.values >> np.uint64(32)) ^ ngrams.values.astype(np.uint32)
            indices = (
                hash32 * np.uint64((1 << hash_bits) - num_reserved)
            ) >> np.uint64(32)
            feature_groups.append(
                ngrams.with_values(indices.astype(np.int32) + num_reserved)
            )
    reserved_indices = np.stack(
        [np.zeros(len(codes), np.int32), 1 + np.frexp(codes.sizes)[1]], axis=1
    )
    rows = [
        np.concatenate(parts)
        for parts in zip(reserved_indices, *feature_groups, strict=True)
    ]
    indices, counts = Ragged.from_rows(rows, np.int32).distinct()
    totals = np.repeat(np.maximum(codes.sizes, 1) * len(feature_groups), indices.sizes)
    values = _FEATURE_NORM * np.sqrt(counts / totals, dtype=np.float32)
    values[indices.values < num_reserved] = 1
    return indices, values


def _get_word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Map uppercase to ``A``, other letters to ``a`` and digits to ``0``, capping runs at four."""
    byte_classes = np.arange(256, dtype=np.uint8)
    byte_classes[0x80:] = ord("a")
    for chars in (string.ascii_uppercase, string.ascii_lowercase, string.digits):
        byte_classes[list(chars.encode())] = ord(chars[0])
    word_bytes = Ragged.from_binary(vocabulary)
    shapes = byte_classes[word_bytes.values]
    is_run_start = run_start_mask(shapes)
    is_run_start[word_bytes.firsts] = True
    positions = np.arange(len(shapes))
    offset_in_run = positions - np.maximum.accumulate(positions * is_run_start)
    return word_bytes.with_values(shapes).where(offset_in_run < 4).to_binary()
