"""Importance resampling: sample the documents that are most similar to a target corpus.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood
ratio under the two models. Taking the top weights after adding Gumbel noise samples without
replacement (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Log values are stored as fixed-point integers (thousandths), so sums are exact in any order. The
texts are scanned twice and never shuffled. Only bucket counts and a few numbers per document are
exchanged between tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.byte_words import find_words, to_lowercase_bytes
from hazecast.llm.crc_matrices import crc32
from hazecast.llm.frames import map_texts, sanitize_utf8, slice_texts
from hazecast.llm.ragged import Ragged, sizes_to_offsets
from hazecast.llm.ranking import with_global_rank
from hazecast.runtime import temporary_table

# Fixed-point scale: weights and noise are natural logarithms multiplied by this factor.
PRECISION = 1000
# Capping the bucket count bounds the data collected to the driver or shipped with tasks.
MAX_BUCKETS = 1 << 22

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())


@dataclass(frozen=True)
class HashedNgrams:
    """Hashed features for all n-grams of ``min_words`` to ``max_words`` words, including repeats.

    ASCII letters are lowercased, and every non-alphanumeric ASCII character is a word separator. An
    n-gram's bucket is the CRC-32 of its words, joined by single spaces, modulo ``buckets``.
    """

    min_words: int = 1
    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_words <= self.max_words and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(f"Invalid settings: {self}")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, list[Ragged]]:
        """Return each text's word count and, for each n-gram length, its feature buckets."""
        text_bytes = to_lowercase_bytes(texts)
        word_bytes, word_offsets = find_words(text_bytes, _SEPARATORS)
        words = word_bytes.to_binary()
        word_indices = Ragged(
            np.arange(len(words)), np.searchsorted(word_offsets, text_bytes.starts)
        )
        remaining = (
            np.repeat(word_indices.starts[1:], word_indices.sizes) - word_indices.values
        )
        buckets = []
        for length in range(self.min_words, self.max_words + 1):
            ngram_starts, ngrams = word_indices, words
            if length > 1:
                ngram_starts = word_indices.where(remaining >= length)
                ngram_words = (
                    words.take(ngram_starts.values + offset) for offset in range(length)
                )
                ngrams = pc.binary_join_element_wise(*ngram_words, b" ")
            encoded = ngrams.dictionary_encode()
            bucket_lookup = crc32(Ragged.from_binary(encoded.dictionary)) % self.buckets
            buckets.append(
                ngram_starts.with_values(bucket_lookup[encoded.indices.to_numpy()])
            )
        return word_indices.sizes, buckets


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings to sample ``percent`` (rounded down) of documents with at least ``min_words`` words."""

    percent: int = 10
    min_words: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"Invalid settings: {self}")

    def noise(self, doc_id: Column) -> Column:
        """Return Gumbel noise derived only from the seed and id, so task retries are deterministic."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / 2**32
        return F.floor(-PRECISION * F.log(-F.log(uniform)))


def count_bucket_features(
    corpus: DataFrame, features: HashedNgrams, text_col: str = "text"
) -> np.ndarray:
    """Count the features in each hash bucket across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                for buckets in features.of(batch["text"][rows])[1]:
                    counts += np.bincount(buckets.values, minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    texts = corpus.select(sanitize_utf8(F.col(text_col)).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, count long")
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    result = np.zeros(features.buckets, np.int64)
    result[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return result


def compute_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of target to source probability, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    ratios = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.array(
        [math.floor(PRECISION * math.log(ratio)) for ratio in ratios], np.int64
    )


def importance_weight(
    text: Column, features: HashedNgrams, log_ratios: np.ndarray
) -> Column:
    """Return a struct of ``n_words``, ``n_features`` and ``weight`` for each text.

    The weight is the sum of ``log_ratios`` over the text's features.
    """

    def compute_weights(texts: pa.Array) -> pa.Array:
        word_counts, buckets_by_length = features.of(texts)
        feature_counts = sum(buckets.sizes for buckets in buckets_by_length)
        weights = sum(
            np.diff(sizes_to_offsets(log_ratios[b.values])[b.starts])
            for b in buckets_by_length
        )
        columns = {
            "n_words": word_counts,
            "n_features": feature_counts,
            "weight": weights,
        }
        return pa.record_batch(columns).to_struct_array()

    return map_texts(
        text, compute_weights, "n_words long, n_features long, weight long"
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    config: ResamplingConfig = ResamplingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    The score is the weight plus noise. Sampled rows are ranked from 1 by descending score, with
    ties broken by ascending id. All other rows have a null rank.

    Null and empty texts have no features and a weight of 0. Long texts are not truncated. A row
    with a null id gets a weight but no score, and is excluded from sampling. Duplicate rows are
    counted and sampled individually. An empty ``target`` is treated as the uniform distribution,
    and empty ``documents`` produce an empty result. Other columns of both inputs are ignored.
    """
    log_ratios = compute_log_ratios(
        *(count_bucket_features(df, features, text_col) for df in (documents, target))
    )
    metrics = importance_weight(F.col(text_col), features, log_ratios).alias("measured")
    weighted = documents.select(F.col(id_col).alias("id"), metrics).select(
        "id", "measured.*"
    )
    scored = weighted.withColumn("score", F.col("weight") + config.noise(F.col("id")))
    is_eligible = (F.col("n_words") >= config.min_words) & F.col("score").isNotNull()
    with temporary_table(scored.withColumn("eligible", is_eligible), "weights") as rows:
        sample_size = rows.where("eligible").count() * config.percent // 100
        ranked = with_global_rank(
            rows, [F.desc("eligible"), F.desc("score"), F.asc("id")]
        )
    rank = F.when(F.col("rank") <= sample_size, F.col("rank")).alias("rank")
    doc_id = F.col("id").alias(id_col)
    return ranked.select(doc_id, "n_words", "n_features", "weight", "score", rank)


def select_sampled_documents(
    documents: DataFrame, ranks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Filter ``documents`` to the ids ranked by ``resample``, keeping all columns."""
    return documents.join(
        ranks.where("rank IS NOT NULL").select(id_col), id_col, "left_semi"
    )
