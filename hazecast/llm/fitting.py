"""Train text classifiers on a bounded sample in Spark tasks, and save and load their weights."""

import io
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import ScratchSpace, broadcast_if_small, sanitize_utf8
from hazecast.runtime import create_small_df
from hazecast.sources.snapshots import SnapshotTable

# The weights of a fitted model: named arrays of fixed or bounded size.
Weights = Mapping[str, np.ndarray]

_WEIGHTS_SCHEMA = "weights binary"


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for a classifier's training sample.

    For each label, the ``rows_per_label`` documents with the smallest id hashes are sampled. They
    are partitioned into tasks of about ``task_rows`` rows, and each task reads whole texts in hash
    order until it reaches ``task_bytes``.
    """

    rows_per_label: int
    task_rows: int
    task_bytes: int = 32 << 20


def fit_per_partition(
    documents: DataFrame,
    labels: DataFrame,
    fit_fn: Callable[[pa.Array, np.ndarray], Weights],
    config: SamplingConfig,
    id_col: str,
    text_col: str,
    label_col: str,
) -> list[Weights]:
    """Return the result of ``fit_fn(texts, labels)`` for each partition of the training sample.

    An empty sample returns an empty list. Labels other than 0 and 1 are ignored, and a document
    with both is labeled 1. Rows are deduplicated, and null texts are treated as empty.
    """
    id_hash = F.xxhash64("id")
    valid_labels = (
        labels.select(id_col, F.col(label_col).try_cast("int"))
        .toDF("id", "label")
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(documents.select(id_col).toDF("id"), "id", "left_semi")
    )
    negatives, positives = (
        valid_labels.where(F.col("label") == label)
        .orderBy(id_hash)
        .limit(config.rows_per_label)
        for label in (0, 1)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = pa.concat_batches(list(batches)).sort_by("order")
        weights = fit_fn(examples["text"], examples["label"].to_numpy())
        yield pa.record_batch(
            {"task": examples["task"][:1], "weights": [_serialize_weights(weights)]}
        )

    with ScratchSpace() as scratch:
        sample = scratch.table(negatives.union(positives), "sample")
        num_tasks = max(1, math.ceil(sample.count() / config.task_rows))
        texts = documents.select(
            id_col, F.coalesce(sanitize_utf8(F.col(text_col)), F.lit(""))
        )
        examples = texts.toDF("id", "text").join(broadcast_if_small(sample), "id")
        examples = examples.withColumns(
            {
                "task": F.pmod(F.hash("id"), F.lit(num_tasks)),
                "order": F.xxhash64("id", "text"),
            }
        )
        window = Window.partitionBy("task").orderBy("order")
        text_size = F.octet_length("text")
        capped_examples = (
            examples.repartitionById(num_tasks, "task")
            .withColumn("previous", F.lag("order").over(window))
            .where("NOT previous <=> `order`")
            .withColumn("before", F.sum(text_size).over(window) - text_size)
            .where(F.col("before") < config.task_bytes)
        )
        models = capped_examples.groupBy("task").applyInArrow(
            fit_partition, f"task int, {_WEIGHTS_SCHEMA}"
        )
        return [_deserialize_weights(row.weights) for row in sorted(models.collect())]


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Save model weights as a new version under ``path``."""
    weights_df = create_small_df(
        spark, [{"weights": _serialize_weights(weights)}], _WEIGHTS_SCHEMA
    )
    SnapshotTable(spark, path, _WEIGHTS_SCHEMA).update(lambda _: weights_df)


def load_weights(spark: SparkSession, path: str, version: int | None = None) -> Weights:
    """Load model weights written by ``save_weights``, defaulting to the latest version."""
    row = SnapshotTable(spark, path, _WEIGHTS_SCHEMA).read(version).first()
    if row is None:
        raise FileNotFoundError(f"No model has been saved under {path}.")
    return _deserialize_weights(row.weights)


def _serialize_weights(weights: Weights) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, allow_pickle=False, **weights)
    return buffer.getvalue()


def _deserialize_weights(data: bytes) -> Weights:
    return dict(np.load(io.BytesIO(data)))
