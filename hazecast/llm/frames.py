"""DataFrame helpers for the corpus operators: Arrow UDFs, temporary tables and joins."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.ragged import run_start_mask
from hazecast.runtime import temporary_table

# Approximate bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 << 20
# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 1_000_000


class ScratchSpace(ExitStack):
    """Manages temporary tables in shared storage that survive executor loss, released on exit."""

    def table(self, df: DataFrame, label: str) -> DataFrame:
        return self.enter_context(temporary_table(df, label))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices each, unless the caller has already set a size.

    With Spark's 64 MB default, each task and its Python worker hold several copies of a batch
    off-heap. The batch size does not affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 4 * SLICE_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if small enough; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate on ``key`` in a way that lets Spark split skewed partitions.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
    Passing the join key through ``explode`` forces a separate shuffle on the aggregate side.
    """
    return df.join(agg_df.withColumn(key, F.explode(F.array(key))), key, how)


def temp_column_name(label: str) -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"{label}_{uuid.uuid4().hex}"


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes in ``text``, since Arrow requires valid UTF-8."""
    return F.make_valid_utf8(text.cast("string"))


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by at most one row."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(run_start_mask(cumulative_sizes // limit)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts), limit)


def map_texts(
    text: Column,
    func: Callable[..., pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply ``func(texts, *beside)`` as an Arrow UDF on about ``limit`` bytes of text at a time."""

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_texts(arrays[0], limit):
                yield func(*(array[row_slice] for array in arrays))

    return F.arrow_udf(apply_to_slices, return_type)(sanitize_utf8(text), *beside)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Group by the integer ``keys`` and apply ``func`` to each group.

    The caller must bound the group size. Unlike ``applyInArrow``, this transfers many small groups
    in a single Arrow batch.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_values = np.stack([batch[key].to_numpy() for key in keys])
            starts = np.flatnonzero(
                np.any([run_start_mask(key) for key in key_values], axis=0)
            ).tolist()
            for start, stop in pairwise([*starts, len(batch)]):
                yield key_values[:, start].tolist(), batch[start:stop]

    def concat_results(results: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            {n: np.concatenate([r[n] for r in results]) for n in results[0]}
        )

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            results.append(func(pa.concat_batches([chunk for _, chunk in group])))
            if len(results) == 256:
                yield concat_results(results)
                results = []
        if results:
            yield concat_results(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_to_groups, schema)
    )
