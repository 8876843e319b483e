"""Point-in-time AQI per location, as of each record's arrival, backed by Spark's state store.

A micro-batch reads and writes state only for the keys it contains. Each task deduplicates its rows
by hour before the shuffle, which limits skew when one location receives most of the records.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hazecast.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR
from hazecast.operators.series_sweep import WindowFeature
from hazecast.runtime import register_pickle_by_value
from hazecast.schema import AQI_COLUMN, SERIES_KEY, double_columns_ddl

register_pickle_by_value(__name__)

_MICROS_PER_WEEK = 7 * MICROS_PER_DAY
_STATE_SCHEMA = "times array<bigint>, arrivals array<bigint>, values array<double>"
# Maximum number of rows whose window frames are materialized at a time.
_FRAME_ROWS = 256

StateUpdateFunc = Callable[
    [tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]
]


class _Hours(NamedTuple):
    """Each hour's first record, sorted by time. Times are in microseconds; a missing AQI is NaN."""

    times: np.ndarray
    arrivals: np.ndarray
    values: np.ndarray

    @classmethod
    def load(cls, state: GroupState) -> "_Hours":
        columns = state.get if state.exists else ([], [], [])
        return cls(*map(np.array, columns, (np.int64, np.int64, np.float64)))

    def save(self, state: GroupState, first: int = 0) -> None:
        state.update(tuple(column[first:].tolist() for column in self))

    def with_deliveries(self, batches: Iterable[pd.DataFrame]) -> "_Hours":
        hours = self
        for batch in batches:
            incoming = (
                batch[name].to_numpy() for name in ("time", "arrival_id", AQI_COLUMN)
            )
            combined = _Hours(*map(np.append, hours, incoming))
            order = np.lexsort((combined.arrivals, combined.times))
            first_indices = order[
                np.unique(combined.times[order], return_index=True)[1]
            ]
            hours = _Hours(*(column[first_indices] for column in combined))
        return hours

    def frames(
        self, indices: np.ndarray, lookback_micros: int, frame_size: int
    ) -> np.ndarray:
        """Return the values visible to each row on arrival as ``[row, lag]``; lag 0 is the row itself."""
        age = self.times[indices, None] - self.times[::-1]
        visible = (
            (age >= 0)
            & (age <= lookback_micros)
            & (self.arrivals[::-1] <= self.arrivals[indices, None])
        )
        lags = visible.cumsum(axis=1) - 1
        row_idx, source_idx = np.nonzero(visible & (lags < frame_size))
        frames = np.full((len(indices), frame_size), np.nan)
        frames[row_idx, lags[row_idx, source_idx]] = self.values[::-1][source_idx]
        return frames


def stream_latest_aqi(records_df: DataFrame) -> DataFrame:
    """Stream the latest hour with a non-null AQI for each location in a micro-batch.

    State holds that hour plus any newer hours whose first record had no AQI, because revisions
    of those must be ignored. Older hours can no longer affect the result and are evicted.
    """

    def update_state(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        hours = _Hours.load(state).with_deliveries(batches)
        latest_idx = np.flatnonzero(~np.isnan(hours.values))[-1:]
        hours.save(state, latest_idx.max(initial=0))
        if len(latest_idx):
            latest_record = {
                "datetime": hours.times[latest_idx],
                AQI_COLUMN: hours.values[latest_idx],
            }
            yield pd.DataFrame({"location": key[0]} | latest_record)

    return _apply_with_state(
        _deduplicate_within_batches(records_df),
        SERIES_KEY,
        update_state,
        f"{AQI_COLUMN} double",
    )


def stream_point_in_time_features(
    records_df: DataFrame, features: Sequence[WindowFeature], history_hours: int
) -> DataFrame:
    """Stream each hour's first record with point-in-time AQI ``features``.

    Features are computed over the record and the same location's rows that have a lower
    ``arrival_id`` and are at most ``history_hours`` older. State is keyed by location and week and
    holds that week's hours plus the preceding lookback window. However late a row arrives, it
    updates only the weeks that include it.
    """
    lookback_micros = history_hours * MICROS_PER_HOUR
    frame_size = max(feature.rows for feature in features) + 1

    def update_state(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        (location, week_start), stored = key, _Hours.load(state)
        hours = stored.with_deliveries(batches)
        if len(hours.times) > len(stored.times):
            hours.save(state)
        new_indices = np.flatnonzero(
            (hours.times >= week_start) & ~np.isin(hours.times, stored.times)
        )
        for indices in (
            new_indices[first : first + _FRAME_ROWS]
            for first in range(0, len(new_indices), _FRAME_ROWS)
        ):
            frames = hours.frames(indices, lookback_micros, frame_size)
            with np.errstate(all="ignore"):
                feature_columns = {
                    feature.name: _aggregate_frames(feature, frames)
                    for feature in features
                }
            base_columns = dict(
                zip(
                    ("datetime", "arrival_id", AQI_COLUMN),
                    (column[indices] for column in hours),
                )
            )
            yield pd.DataFrame({"location": location} | base_columns | feature_columns)

    weeks_expr = f"explode(sequence(time - pmod(time, {_MICROS_PER_WEEK}), time + {lookback_micros}, {_MICROS_PER_WEEK}))"
    keyed_df = _deduplicate_within_batches(records_df).withColumn(
        "week", F.expr(weeks_expr)
    )
    columns_ddl = f"arrival_id bigint, {double_columns_ddl([AQI_COLUMN, *(feature.name for feature in features)])}"
    return _apply_with_state(keyed_df, [*SERIES_KEY, "week"], update_state, columns_ddl)


def _aggregate_frames(feature: WindowFeature, frames: np.ndarray) -> np.ndarray:
    if feature.kind == "lag":
        return frames[:, feature.rows]
    if feature.kind == "delta":
        return (frames[:, 0] - frames[:, feature.rows]) / feature.rows
    values = frames[:, : feature.rows]
    is_valid = ~np.isnan(values)
    mean = values.sum(axis=1, where=is_valid) / is_valid.sum(axis=1)
    if feature.kind == "rolling_mean":
        return mean
    sum_of_squares = np.square(values - mean[:, None]).sum(axis=1, where=is_valid)
    return np.sqrt(sum_of_squares / np.maximum(is_valid.sum(axis=1) - 1, 0))


def _deduplicate_within_batches(records_df: DataFrame) -> DataFrame:
    """Keep the first record per location and hour in each Arrow batch.

    Uses ``mapInArrow`` because the stateful operator cannot follow a streaming aggregation.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_table = pa.table(batch.sort_by("arrival_id"))
            grouped = sorted_table.group_by(["location", "time"], use_threads=False)
            first_records = grouped.aggregate(
                [("arrival_id", "first"), (AQI_COLUMN, "first")]
            )
            yield from first_records.rename_columns(batch.schema.names).to_batches()

    aqi_expr = f"coalesce({AQI_COLUMN}, double('NaN')) AS {AQI_COLUMN}"
    projected_df = records_df.selectExpr(
        "location", "unix_micros(datetime) AS time", "arrival_id", aqi_expr
    )
    return projected_df.mapInArrow(
        deduplicate,
        f"location string, time bigint, arrival_id bigint, {AQI_COLUMN} double",
    )


def _apply_with_state(
    df: DataFrame, keys: Sequence[str], update_func: StateUpdateFunc, columns_ddl: str
) -> DataFrame:
    schema = f"location string, datetime bigint, {columns_ddl}"
    result_df = df.groupBy(*keys).applyInPandasWithState(
        update_func, schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return result_df.withColumn("datetime", F.timestamp_micros("datetime"))
