"""Forecast origins stored as compressed blocks, for the repeated scans made during training.

Three quarters of the features are window features over the others, and the context and labels are
derived from the AQI. Recomputing them costs about as much as reading them, so a block stores only
their source columns ("folding"), and the worker that reads it recomputes the rest ("unfolding").
The results are bit-identical.

A few anchor rows store their final features. They supply every value that the fill would take from
beyond them, so only the segments between anchors that contain a selected origin are recomputed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.functions.batches import (
    Batches,
    compress_arrays,
    split_by_series,
    decompress_arrays,
    find_series_starts,
)
from hazecast.functions.horizons import MAX_HORIZON
from hazecast.functions.matrices import (
    to_nullable_array,
    to_bytes,
    to_struct_array,
    to_matrix,
)
from hazecast.models.samples import (
    CONTEXT,
    CONTEXT_LAGS,
    CONTEXT_ROWS,
    TRAIN_PERCENT,
    WARM_UP_ROWS,
)
from hazecast.operators.series_sweep import (
    POSITION_COLUMNS,
    PostSweepStep,
    SeriesColumns,
    WindowFeature,
    iter_series_aligned_batches,
)
from hazecast.runtime import register_pickle_by_value
from hazecast.schema import AQI_COLUMN, HOUR_KEY, SERIES_KEY, double_columns_ddl

register_pickle_by_value(__name__)

BatchPredicate = Callable[[pa.RecordBatch], pa.BooleanArray]

# Blocks are small but compute-heavy, so partitioning by size alone would create too few tasks.
TASKS_PER_CORE = 4

_ORIGIN_COLUMNS = (*HOUR_KEY, "features", *CONTEXT, "split", "is_last", "labels")
_ORIGIN_SCHEMA = (
    f"location string, datetime timestamp, features binary, {double_columns_ddl(CONTEXT)}, "
    "split string, is_last boolean, labels array<double>"
)
# A block is keyed by the location and series row index of its first origin. It contains either
# complete series (``whole``) or a chunk of one long series.
_BLOCK_SCHEMA = (
    "location string, series_row bigint, whole boolean, hours binary, sources binary"
)


@dataclass(frozen=True)
class FoldingSpec:
    """Block encoding for the features in ``names``; ``windows`` are recomputed on read."""

    names: Sequence[str]
    windows: Sequence[WindowFeature] = ()

    @property
    def sources(self) -> list[str]:
        source_by_feature = {window.name: window.source for window in self.windows}
        return list(
            dict.fromkeys(source_by_feature.get(name, name) for name in self.names)
        )

    @property
    def step(self) -> PostSweepStep:
        """The block-encoding step. The sweep must fill in both directions and pack ``names``."""
        return PostSweepStep(self._fold, _BLOCK_SCHEMA, self.sources)

    def unfold(
        self,
        blocks: Batches,
        columns: Sequence[str],
        predicates: Sequence[BatchPredicate],
    ) -> Batches:
        """Decode each block and yield ``columns`` for the origins that match all ``predicates``."""
        for batch in blocks:
            for block_idx in range(len(batch)):
                hours, block_slice = decompress_arrays(
                    batch["hours"][block_idx].as_py()
                )
                origins = _compute_origin_columns(hours)[block_slice]
                is_selected = np.ones(len(origins), bool)
                for predicate in predicates:
                    is_selected &= predicate(origins).to_numpy(zero_copy_only=False)
                if not is_selected.any():
                    continue
                origins = origins.filter(is_selected)
                if "features" in columns:
                    sources, anchor_features = decompress_arrays(
                        batch["sources"][block_idx].as_py()
                    )
                    features = to_struct_array(
                        self._features(
                            hours, block_slice, is_selected, sources, anchor_features
                        )
                    )
                    origins = origins.append_column("features", features)
                yield origins.select(columns)

    def _fold(self, batches: Batches) -> Batches:
        # After forward and backward fill, a series' AQI is null in either all rows or none.
        valid_batches = (
            b.filter(b[AQI_COLUMN].is_valid()) if b[AQI_COLUMN].null_count else b
            for b in batches
        )
        lookback = max(
            *CONTEXT_LAGS, CONTEXT_ROWS, WARM_UP_ROWS, *(w.rows for w in self.windows)
        )
        for batch, block_slice in iter_series_aligned_batches(
            valid_batches, SERIES_KEY, before=lookback, after=MAX_HORIZON
        ):
            # Copy the rows, because a slice would carry its parent's entire buffers with it.
            hours = batch.select([*HOUR_KEY, AQI_COLUMN, *POSITION_COLUMNS]).take(
                np.arange(len(batch))
            )
            sources = to_matrix(batch["unfilled"], len(self.sources)).T
            anchor_indices = block_slice.start + np.flatnonzero(
                _mark_anchor_rows(hours[block_slice])
            )
            anchor_features = to_matrix(
                batch["features"].take(anchor_indices), len(self.names)
            )
            row_idx, series_length = (
                hours[name].to_numpy()[block_slice] for name in POSITION_COLUMNS
            )
            yield pa.record_batch(
                {
                    name: batch[name].take([block_slice.start])
                    for name in ("location", "series_row")
                }
                | {
                    "whole": [
                        bool(row_idx[0] == 0 and row_idx[-1] == series_length[-1] - 1)
                    ]
                }
                | {
                    "hours": [compress_arrays((hours, block_slice))],
                    "sources": [compress_arrays((sources, anchor_features))],
                }
            )

    def _features(
        self,
        hours: pa.RecordBatch,
        block_slice: slice,
        is_selected: np.ndarray,
        sources: np.ndarray,
        anchor_features: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each feature's filled values for the selected rows within ``block_slice``."""
        is_anchor = _mark_anchor_rows(hours[block_slice])
        segment_ids = np.cumsum(
            is_anchor | (hours["series_row"].to_numpy()[block_slice] == 0)
        )
        is_required = is_anchor | np.isin(
            segment_ids, segment_ids[is_selected & ~is_anchor]
        )
        if is_anchor[is_required].all():
            yield from anchor_features.T[:, is_selected[is_anchor]]
            return

        required_indices = block_slice.start + np.flatnonzero(is_required)
        lookback = max([0, *(w.rows for w in self.windows)])
        padded_mask = np.bincount(required_indices, minlength=len(hours) + lookback) > 0
        frame_indices = np.flatnonzero(
            sliding_window_view(padded_mask, lookback + 1).any(axis=1)
        )
        frame_series, required_series = (
            SeriesColumns(
                find_series_starts(hours.take(indices), SERIES_KEY), len(indices)
            )
            for indices in (frame_indices, required_indices)
        )
        required_positions = frame_indices.searchsorted(required_indices)
        anchor_positions = np.flatnonzero(is_anchor[is_required])
        output_positions = np.flatnonzero(is_selected[is_required])
        values = dict(zip(self.sources, sources.take(frame_indices, axis=1)))
        with np.errstate(all="ignore"):
            values |= frame_series.evaluate(self.windows, values)
        for name, anchor_values in zip(self.names, anchor_features.T):
            column = values[name].take(required_positions)
            column[anchor_positions] = anchor_values
            yield required_series.fill(column, backward=True).take(output_positions)


@dataclass(frozen=True)
class FoldedOrigins:
    """A lazy view of the origins in ``blocks`` that can replace a DataFrame in batch processing."""

    blocks: DataFrame
    folding: FoldingSpec
    columns: Sequence[str] = _ORIGIN_COLUMNS
    conditions: Sequence[BatchPredicate] = ()

    @property
    def sparkSession(self) -> SparkSession:
        return self.blocks.sparkSession

    @property
    def schema(self) -> StructType:
        full_schema = StructType.fromDDL(_ORIGIN_SCHEMA)
        return StructType([full_schema[name] for name in self.columns])

    def select(self, *columns: str) -> "FoldedOrigins":
        """Select ``columns``. Features are neither read nor computed unless selected."""
        return replace(self, columns=columns)

    def only(self, predicate: BatchPredicate) -> "FoldedOrigins":
        return replace(self, conditions=(*self.conditions, predicate))

    def of_split(self, split: str) -> "FoldedOrigins":
        return self.only(lambda origins: pc.equal(origins["split"], split))

    def last(self) -> "FoldedOrigins":
        """Filter to the last origin of each location's series."""
        return self.only(lambda origins: origins["is_last"])

    def mapInArrow(
        self, func: Callable[[Batches], Batches], schema: StructType | str
    ) -> DataFrame:
        """Decode the origins and apply ``func`` to them in the same worker."""
        folding = self.folding
        columns = list(self.columns)
        predicates = self.conditions

        def decode_and_apply(blocks: Batches) -> Batches:
            return func(folding.unfold(blocks, columns, predicates))

        block_columns = ["hours", "sources"] if "features" in columns else ["hours"]
        return self.blocks.select(block_columns).mapInArrow(decode_and_apply, schema)

    def map_series(
        self,
        func: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: StructType | str,
        is_materialized: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each location's complete series of origins, in time order.

        Only blocks are shuffled, and a worker holds one block and one series in memory at a time.
        Materialized blocks are cheap to scan twice, so with ``is_materialized`` only the chunks of
        long series are shuffled.
        """

        def apply_per_series(batches: Batches) -> Batches:
            chunks = (
                chunk
                for batch in batches
                for chunk in split_by_series(_encode_features(batch), SERIES_KEY)
            )
            for _, series_chunks in groupby(
                chunks, lambda chunk: chunk["location"][0].as_py()
            ):
                yield func(pa.concat_batches(list(series_chunks)))

        num_partitions = (
            TASKS_PER_CORE * self.sparkSession.sparkContext.defaultParallelism
        )
        to_shuffle_df = (
            self.blocks.where("NOT whole") if is_materialized else self.blocks
        )
        partitioned_df = to_shuffle_df.repartition(num_partitions, "location")
        sorted_df = partitioned_df.sortWithinPartitions("location", "series_row")
        if is_materialized:
            sorted_df = sorted_df.union(self.blocks.where("whole"))
        return replace(self, blocks=sorted_df).mapInArrow(apply_per_series, schema)

    def rows(self) -> DataFrame:
        """Return a DataFrame with one row per origin."""
        return self.mapInArrow(
            lambda batches: map(_encode_features, batches), self.schema
        )


Origins = DataFrame | FoldedOrigins


def filter_labelled(origins: Origins) -> Origins:
    """Keep the origins that have at least one label."""
    if isinstance(origins, FoldedOrigins):
        return origins.only(
            lambda batch: pc.greater(batch["labels"].value_lengths(), 0)
        )
    return origins.where("size(labels) > 0")


def count_partitions(origins: Origins) -> int:
    """Return the number of partitions in a scan of the origins."""
    df = origins.blocks if isinstance(origins, FoldedOrigins) else origins
    return df.rdd.getNumPartitions()


def _encode_features(origins: pa.RecordBatch) -> pa.RecordBatch:
    if "features" not in origins.column_names:
        return origins
    features = to_bytes(
        to_matrix(origins["features"], origins["features"].type.num_fields)
    )
    return origins.set_column(
        origins.column_names.index("features"), "features", features
    )


def _mark_anchor_rows(hours: pa.RecordBatch) -> np.ndarray:
    """Flag the block's first and last rows, and each series' first test row and last row."""
    row_idx, series_length = (hours[name].to_numpy() for name in POSITION_COLUMNS)
    is_anchor = (row_idx == series_length * TRAIN_PERCENT // 100) | (
        row_idx == series_length - 1
    )
    is_anchor[[0, -1]] = True
    return is_anchor


def _compute_origin_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    aqi, row_idx, series_length = (
        batch[name].to_numpy() for name in (AQI_COLUMN, *POSITION_COLUMNS)
    )
    train_size = series_length * TRAIN_PERCENT // 100
    split_starts = np.flatnonzero((row_idx == 0) | (row_idx == train_size))
    splits = SeriesColumns(np.union1d(0, split_starts), len(aqi))

    lags = [splits.lag(aqi, offset, default=aqi) for offset in CONTEXT_LAGS]
    with np.errstate(all="ignore"):
        rolling_stats = splits.rolling(aqi, CONTEXT_ROWS), splits.rolling(
            aqi, CONTEXT_ROWS, ddof=0
        )
    label_counts = np.minimum(splits.later_rows, MAX_HORIZON) * (
        splits.earlier_rows >= WARM_UP_ROWS
    )
    future_aqi = sliding_window_view(np.pad(aqi[1:], (0, MAX_HORIZON)), MAX_HORIZON)
    labels = future_aqi[np.arange(MAX_HORIZON) < label_counts[:, None]]
    return pa.record_batch(
        {name: batch[name] for name in HOUR_KEY}
        | dict(zip(CONTEXT, map(to_nullable_array, (aqi, *lags, *rolling_stats))))
        | {
            "split": pc.if_else(row_idx < train_size, "train", "test"),
            "is_last": row_idx == series_length - 1,
            "labels": pa.ListArray.from_arrays(
                np.append(0, label_counts.cumsum()), labels
            ),
        }
    )
