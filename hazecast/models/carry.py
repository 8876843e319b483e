"""Compute forecast origins from a store's recent rows and a snapshot of the earlier history.

Training forward-fills missing features with no age limit, and window frames are row-based rather
than time-based. A forecast therefore depends on the full history, but only through each column's
last known value and the last few raw rows. The snapshot stores these in one row per location, as
of a midnight cutoff that advances with the current time. Updates are incremental: they read the
days elapsed and the commits added since the previous snapshot.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.batches import find_series_starts
from hazecast.functions.clock import from_micros, start_of_day
from hazecast.functions.matrices import to_nullable_array, to_columns, to_lists
from hazecast.models.samples import live_origins
from hazecast.operators.aqi import with_target
from hazecast.operators.features import (
    ALL_WINDOWS,
    MODEL_FEATURES,
    derive_features,
    require_features,
)
from hazecast.operators.history import LIVE_LOOKBACK, filter_recent
from hazecast.operators.series_sweep import PostSweepStep, sweep_series
from hazecast.operators.spans import Span, get_enclosing_span, find_affected_spans
from hazecast.operators.windows import fill_nulls
from hazecast.runtime import register_pickle_by_value
from hazecast.schema import (
    AQI_COLUMN,
    HOUR_KEY,
    SERIES_KEY,
    VARIABLE_COLUMNS,
    double_columns_ddl,
)
from hazecast.sources.commits import create_empty_df
from hazecast.sources.hourly_store import HourlyStore
from hazecast.sources.snapshots import SnapshotTable

register_pickle_by_value(__name__)

# Columns whose last non-null values are stored in ``known``, and the max raw rows in ``tail``.
FORWARD_FILLED_COLUMNS = (AQI_COLUMN, *MODEL_FEATURES)
TAIL_ROWS = max(feature.rows for feature in ALL_WINDOWS)

_LAST_KNOWN_SCHEMA = "location string, datetime timestamp, known array<double>"
_LAST_KNOWN_WITH_TAIL_SCHEMA = f"{_LAST_KNOWN_SCHEMA}, tail array<struct<datetime timestamp, {double_columns_ddl(VARIABLE_COLUMNS)}>>"
_SNAPSHOT_SCHEMA = f"{_LAST_KNOWN_WITH_TAIL_SCHEMA}, cut timestamp, as_of_commit int"
_ONE_MICROSECOND = timedelta(microseconds=1)


class SnapshottedHistory:
    """Wrap a feature store and maintain a per-location history snapshot in its directory.

    The snapshot cutoff lags the current time by at least ``settled``. A row that arrives later
    than that triggers a full re-read of its location's history, so set ``settled`` to cover the
    typical delay of the slowest feed.
    """

    def __init__(self, store: HourlyStore, settled: timedelta = LIVE_LOOKBACK) -> None:
        self.store = store
        self.settled = max(settled, LIVE_LOOKBACK)

    def live_origins(
        self,
        now: datetime,
        stored_features: bool = False,
        feature_names: Sequence[str] = MODEL_FEATURES,
    ) -> DataFrame:
        """Return ``TrainingSet.live_origins`` results for the whole store without a full scan."""
        require_features(feature_names, FORWARD_FILLED_COLUMNS)
        commit = self.store.commits.latest()
        snapshot_df = self.advance(now, stored_features, commit)
        recent_df = self.store.during([Span(since=self._cut(now))], commit)

        targets_df = (
            recent_df.dropna(subset=[AQI_COLUMN])
            if stored_features
            else with_target(recent_df)
        )
        last_known_aqi_df = snapshot_df.selectExpr(
            *HOUR_KEY, f"known[{FORWARD_FILLED_COLUMNS.index(AQI_COLUMN)}]"
        )
        filled_df = fill_nulls(
            targets_df.select(*HOUR_KEY, AQI_COLUMN).union(last_known_aqi_df)
        )
        indices_sql = ", ".join(
            str(FORWARD_FILLED_COLUMNS.index(name)) for name in feature_names
        )
        features_df = _get_last_known_values(
            recent_df, snapshot_df, stored_features
        ).selectExpr(
            "location",
            f"transform(array({indices_sql}), place -> known[place]) AS features",
        )
        return live_origins(filter_recent(filled_df, now), ()).join(
            features_df, "location"
        )

    def advance(
        self, now: datetime, stored_features: bool = False, commit: int | None = None
    ) -> DataFrame:
        """Update the snapshot for ``now`` as of ``commit`` (the latest by default) and return it.

        Scans the full store on the first run, after the store is cleared, or if the cutoff or
        commit is older than the snapshot's.
        """
        spark, cutoff = self.store.spark, self._cut(now)
        commit = self.store.commits.latest() if commit is None else commit
        snapshot_path = f"{self.store.commits.path}/_carry/{'stored' if stored_features else 'derived'}"
        table = SnapshotTable(spark, snapshot_path, _SNAPSHOT_SCHEMA)
        snapshot_df, added_df = table.read(), None
        state = snapshot_df.selectExpr(
            "unix_micros(cut) AS cut", "as_of_commit"
        ).first()
        if state and from_micros(state.cut) <= cutoff and state.as_of_commit <= commit:
            added_df = self.store.added_after(state.as_of_commit, commit)

        if added_df is None:
            snapshot_df = create_empty_df(spark, _SNAPSHOT_SCHEMA)
            input_df = self.store.during(
                [Span(until=cutoff - _ONE_MICROSECOND)], commit
            )
        else:
            previous_cutoff = from_micros(state.cut)
            input_df = self.store.during(
                [Span(previous_cutoff, cutoff - _ONE_MICROSECOND)], commit
            )
            late_df = added_df.where(F.col("datetime") < previous_cutoff)
            if spans := find_affected_spans(late_df):
                late_locations_df = late_df.select("location").distinct()
                history_span = Span(
                    until=previous_cutoff - _ONE_MICROSECOND,
                    slots=get_enclosing_span(spans).slots,
                )
                history_df = self.store.during([history_span], commit).join(
                    late_locations_df, "location", "left_semi"
                )
                input_df = input_df.unionByName(history_df)
                snapshot_df = snapshot_df.join(
                    late_locations_df, "location", "left_anti"
                )
            elif previous_cutoff == cutoff:
                return snapshot_df

        updated_df = _get_last_known_values(
            input_df, snapshot_df, stored_features, with_tail=not stored_features
        )
        metadata_columns = {"cut": F.lit(cutoff), "as_of_commit": F.lit(commit)}
        table.update(lambda _: updated_df.withColumns(metadata_columns))
        return table.read()

    def _cut(self, now: datetime) -> datetime:
        return start_of_day((now - self.settled).astimezone(UTC).date())


def _prepend_tail_rows(df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    tail_df = snapshot_df.selectExpr("location", "inline(tail)", "false AS is_new")
    return df.selectExpr(*HOUR_KEY, *VARIABLE_COLUMNS, "true AS is_new").unionByName(
        tail_df
    )


def _get_last_known_values(
    df: DataFrame,
    snapshot_df: DataFrame,
    stored_features: bool,
    with_tail: bool = False,
) -> DataFrame:
    """Return each location's latest timestamp and last non-null values (``known``).

    Rows in ``df`` must be newer than their location's row in ``snapshot_df``. With ``with_tail``,
    ``tail`` is computed in the same pass as the features, so the rows are shuffled only once.
    """
    reduce_step = PostSweepStep(_reduce_to_last_known, _LAST_KNOWN_SCHEMA)
    if stored_features:
        labelled_df = df.selectExpr(*HOUR_KEY, *FORWARD_FILLED_COLUMNS).dropna(
            subset=[AQI_COLUMN]
        )
        partial_df = sweep_series(
            labelled_df, (), SERIES_KEY, pack=FORWARD_FILLED_COLUMNS, then=reduce_step
        )
    else:
        # Tail rows only provide lookback for the new rows; their own window frames are incomplete.
        hourly_df = _prepend_tail_rows(df, snapshot_df)
        if with_tail:
            hourly_df = hourly_df.withColumn("supplied_aqi", F.col(AQI_COLUMN))
            reduce_step = PostSweepStep(
                _reduce_to_last_known_with_tails, _LAST_KNOWN_WITH_TAIL_SCHEMA
            )
        partial_df = derive_features(
            hourly_df,
            pack=FORWARD_FILLED_COLUMNS,
            keep=F.col("is_new"),
            then=reduce_step,
        )
    sorted_known_sql = "sort_array(collect_list(struct(datetime, known))).known"
    merge_sql = (
        "(older, newer) -> zip_with(newer, older, (new, old) -> coalesce(new, old))"
    )
    known_col = F.expr(
        f"aggregate({sorted_known_sql}, CAST(array() AS array<double>), {merge_sql}) AS known"
    )
    grouped = partial_df.union(snapshot_df.select(partial_df.columns)).groupBy(
        "location"
    )
    tail_col = F.expr(
        f"slice(sort_array(flatten(collect_list(tail)), false), 1, {TAIL_ROWS}) AS tail"
    )
    return grouped.agg(
        F.max("datetime").alias("datetime"),
        known_col,
        *([tail_col] if with_tail else []),
    )


def _reduce_to_last_known(swept: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per series to avoid shuffling every wide row."""
    for batch in swept:
        series_starts = find_series_starts(batch, SERIES_KEY)
        row_indices = np.arange(len(batch))
        last_known = np.empty((len(series_starts), len(FORWARD_FILLED_COLUMNS)))
        for col_index, values in enumerate(
            to_columns(batch["features"], len(FORWARD_FILLED_COLUMNS))
        ):
            last_valid_indices = np.maximum.reduceat(
                np.where(np.isnan(values), -1, row_indices), series_starts
            )
            last_known[:, col_index] = np.where(
                last_valid_indices < 0, np.nan, values[last_valid_indices]
            )
        last_row_keys = batch.select(HOUR_KEY).take(
            np.append(series_starts[1:], len(batch)) - 1
        )
        yield last_row_keys.append_column("known", to_lists(last_known))


def _reduce_to_last_known_with_tails(
    swept: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``_reduce_to_last_known`` and add each series' last raw rows per batch as ``tail``."""
    for batch in swept:
        (last_known_batch,) = _reduce_to_last_known([batch])
        series_lengths = np.diff(
            find_series_starts(batch, SERIES_KEY), append=len(batch)
        )
        tail_indices = np.flatnonzero(
            series_lengths.cumsum().repeat(series_lengths) - np.arange(len(batch))
            <= TAIL_ROWS
        )
        tail_batch = batch.take(tail_indices)
        feature_arrays = map(
            to_nullable_array,
            to_columns(tail_batch["features"], len(FORWARD_FILLED_COLUMNS)),
        )
        columns_by_name = dict(zip(tail_batch.column_names, tail_batch.columns)) | dict(
            zip(FORWARD_FILLED_COLUMNS, feature_arrays)
        )
        columns_by_name[AQI_COLUMN] = tail_batch["supplied_aqi"]
        raw_batch = pa.record_batch(
            {name: columns_by_name[name] for name in ("datetime", *VARIABLE_COLUMNS)}
        )
        offsets = np.append(0, series_lengths.clip(max=TAIL_ROWS).cumsum())
        tails = pa.ListArray.from_arrays(offsets, raw_batch.to_struct_array())
        yield last_known_batch.append_column("tail", tails)
