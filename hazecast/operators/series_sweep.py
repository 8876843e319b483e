"""Window features and null filling for wide tables, in one vectorised pass over sorted partitions.

Spark recomputes a sliding window aggregate for every row and column. That is fine for a few
columns, but the full feature table reads over 1,300 frame values per row and then fills 194
columns. Here Spark still shuffles and sorts, and the arithmetic runs on whole Arrow columns. Each
worker buffers a bounded number of rows, regardless of series length.

Window frames and forward fills need only the tail of the previous batch. A backward fill needs each
column's first non-null value, which may be in the last row, so Spark sends a long series twice:
a lookahead pass (flagged ``preview``), followed by the output pass.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from hazecast.functions.batches import find_series_starts
from hazecast.functions.matrices import (
    to_nullable_array,
    to_bytes,
    to_struct_array,
    to_matrix,
)
from hazecast.operators.parcels import group_by_period, unpack_periods, pack_series
from hazecast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

FillMode = Literal["none", "forward", "both"]

# Maximum rows per output batch, and the longest series that a worker buffers in full.
BATCH_ROWS = 20_000
# A row's zero-based index within its series, and the length of that series.
POSITION_COLUMNS = ("series_row", "series_rows")
# Tables with more double columns than this, and otherwise only keys and a timestamp, are packed by
# period for the shuffle.
_WIDE_TABLE_COLUMNS = 100


@dataclass(frozen=True)
class WindowFeature:
    """A window statistic of ``source`` over a time-ordered series. Frames count rows, not hours.

    * ``rolling_mean``: the mean of the non-null values in this row and the previous ``rows`` - 1.
    * ``rolling_std``: their sample standard deviation, or null with fewer than two values.
    * ``lag``: the value ``rows`` rows earlier.
    * ``delta``: the average change per row over the last ``rows`` rows.
    """

    source: str
    kind: Literal["rolling_mean", "rolling_std", "lag", "delta"]
    rows: int

    @property
    def statistic(self) -> str:
        return f"{self.kind}_{self.rows}h"

    @property
    def name(self) -> str:
        return f"{self.source}_{self.statistic}"


@dataclass(frozen=True)
class PostSweepStep:
    """A post-processing step that runs on the sorted sweep output in the same worker.

    Its input batches include ``POSITION_COLUMNS``. The pre-fill values of the columns listed in
    ``unfilled`` are also passed, as a single struct column named ``unfilled``.
    """

    run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: str
    unfilled: Sequence[str] = ()


def sweep_series(
    hours: DataFrame,
    features: Sequence[WindowFeature],
    keys: Sequence[str],
    fill: FillMode = "none",
    pack: Sequence[str] = (),
    keep: Column | None = None,
    then: PostSweepStep | None = None,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``features``, then fill nulls in all double columns within each series of ``keys``.

    The double columns listed in ``pack`` are serialised into one binary vector, ``features``.
    Rows that fail the ``keep`` filter contribute to window frames and fills but are not returned.
    If the input is already partitioned by a subset of the keys, pass that subset as
    ``partition_keys`` to avoid another shuffle.
    """
    dtypes = dict(hours.dtypes)
    if columns_to_cast := {f.source for f in features if dtypes[f.source] != "double"}:
        hours = hours.withColumns(
            {name: F.col(name).cast("double") for name in columns_to_cast}
        )
    fields = [
        *hours.schema,
        *(StructField(feature.name, DoubleType()) for feature in features),
    ]
    double_cols = [
        field.name for field in hours.schema if field.dataType == DoubleType()
    ]
    flat_fields = [
        StructField(field.name, field.dataType)
        for field in fields
        if field.name not in pack
    ]
    packed_fields = [StructField("features", BinaryType())] if pack else []
    flat_names = [
        *(field.name for field in flat_fields),
        *(POSITION_COLUMNS if then else ()),
    ]
    backward = fill == "both"
    lookback = max([1, *(feature.rows for feature in features)])
    other_cols = [name for name in hours.columns if name not in double_cols]
    is_packable = (
        set(other_cols) == {*keys, "datetime"} and keep is None and not partition_keys
    )
    pack_by_period = is_packable and len(double_cols) > _WIDE_TABLE_COLUMNS

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = unpack_periods(batches, "series_row") if pack_by_period else batches
        input_batches = _rebatch_by_series(batches) if backward else batches
        last_values = {}
        for batch, core in iter_overlapping_batches(input_batches, before=lookback):
            starts = find_series_starts(batch, [*keys, "preview"])
            segments = SeriesColumns(starts, len(batch))
            values = dict(
                zip(double_cols, to_matrix(batch["numbers"], len(double_cols)).T.copy())
            )
            with np.errstate(all="ignore"):
                values |= segments.evaluate(features, values)
            unfilled = [values[name] for name in (then.unfilled if then else ())]
            if fill != "none":
                series = SeriesColumns(find_series_starts(batch, keys), len(batch))
                bounds = pairwise([*starts, len(batch)])
                previews = [
                    slice(*pair) for pair in bounds if batch["preview"][pair[0]].as_py()
                ]
                for name, column in values.items():
                    column[: core.start] = last_values.get(name, np.nan)
                    # Overwrite preview rows with their first non-null value, so that the forward
                    # fill carries it into the series' leading nulls.
                    for preview in previews:
                        column[preview] = column[preview][
                            np.isnan(column[preview]).argmin()
                        ]
                    values[name] = series.fill(column, backward)
                    last_values[name] = values[name][-1]
            indices = core.start + np.flatnonzero(
                batch["kept"][core].to_numpy(zero_copy_only=False)
            )
            for offset in range(0, len(indices), BATCH_ROWS):
                yield build_batch(
                    batch, values, unfilled, indices[offset : offset + BATCH_ROWS]
                )

    def build_batch(
        batch: pa.RecordBatch, values: dict, unfilled: list, indices: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            name: (
                to_nullable_array(values[name][indices])
                if name in values
                else batch[name].take(indices)
            )
            for name in flat_names
        }
        if unfilled:
            columns["unfilled"] = to_struct_array(
                column[indices] for column in unfilled
            )
        if pack and then:
            columns["features"] = to_struct_array(
                values[name][indices] for name in pack
            )
        elif pack:
            columns["features"] = to_bytes(
                np.array([values[name][indices] for name in pack]).T
            )
        return pa.record_batch(columns)

    # Spark checks every column's size after each row of an Arrow batch, so one array is cheaper.
    doubles_array = F.expr(
        f"array({', '.join(f'`{name}`' for name in double_cols)}) AS numbers"
    )
    keep_flag = (F.lit(True) if keep is None else keep.eqNullSafe(True)).alias("kept")
    if pack_by_period:
        periods_df = group_by_period(pack_series(hours, double_cols, keys), keys)
        df = _with_series_positions(
            periods_df.select("*", keep_flag), keys, F.col("rows")
        )
    else:
        df = hours.repartition(*partition_keys or keys).select(
            *other_cols, doubles_array, keep_flag
        )
        if backward or then:
            df = _with_series_positions(df, keys, F.lit(1))
    if backward:
        sorted_df = _with_previews(df).sortWithinPartitions(
            *keys, F.desc("preview"), "series_row"
        )
    else:
        sorted_df = df.sortWithinPartitions(*keys, "datetime").withColumn(
            "preview", F.lit(False)
        )
    if then:
        return sorted_df.mapInArrow(
            lambda batches: then.run(process_partition(batches)), then.schema
        )
    return sorted_df.mapInArrow(
        process_partition, StructType(flat_fields + packed_fields)
    )


def iter_overlapping_batches(
    batches: Iterable[pa.RecordBatch], before: int, after: int = 0
) -> Iterator[tuple[pa.RecordBatch, slice]]:
    """Yield overlapping batches, each with a slice that selects its core rows.

    Every input row is in exactly one core slice. Each batch also includes the ``before`` preceding
    rows and the ``after`` following rows as context, where they exist.
    """
    buffer, start = [], 0
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        stop = max(len(combined) - after, start)
        if stop > start:
            yield combined, slice(start, stop)
        start = min(stop, before)
        buffer = [combined[stop - start :]]
    if buffer and len(buffer[0]) > start:
        yield buffer[0], slice(start, len(buffer[0]))


def iter_series_aligned_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], before: int, after: int
) -> Iterator[tuple[pa.RecordBatch, slice]]:
    """Like ``iter_overlapping_batches``, but a batch holds whole series or part of one long one."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_series(filter(len, batches)):
            positions, lengths = (batch[name].to_numpy() for name in POSITION_COLUMNS)
            borders_long_series = np.maximum(lengths[1:], lengths[:-1]) > BATCH_ROWS
            splits = 1 + np.flatnonzero((positions[1:] == 0) & borders_long_series)
            yield from (
                batch[start:stop] for start, stop in pairwise([0, *splits, len(batch)])
            )

    def get_long_series_key(chunk: pa.RecordBatch) -> list:
        is_long = chunk["series_rows"][0].as_py() > BATCH_ROWS
        return [chunk[key][0].as_py() for key in keys] if is_long else []

    for key, chunks in groupby(iter_chunks(), get_long_series_key):
        if key:
            yield from iter_overlapping_batches(chunks, before, after)
        else:
            yield from ((chunk, slice(0, len(chunk))) for chunk in chunks)


def _with_series_positions(
    df: DataFrame, keys: Sequence[str], size: Column
) -> DataFrame:
    """Add ``POSITION_COLUMNS``, where each input row represents ``size`` rows of its series."""
    window = Window.partitionBy(*keys).orderBy("datetime")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_exprs = F.sum(size).over(running_window) - size, F.sum(size).over(
        full_window
    )
    return df.withColumns(dict(zip(POSITION_COLUMNS, position_exprs)))


def _with_previews(df: DataFrame) -> DataFrame:
    is_preview = F.expr(
        f"explode(if(series_rows > {BATCH_ROWS}, array(true, false), array(false)))"
    )
    return df.withColumn("preview", is_preview).withColumn(
        "kept", F.expr("kept AND NOT preview")
    )


def _rebatch_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted stream so that only series longer than ``BATCH_ROWS`` are ever split."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        position, length = (batch[name][-1].as_py() for name in POSITION_COLUMNS)
        split = (
            max(len(batch) - position - 1, 0)
            if position + 1 < length <= BATCH_ROWS
            else len(batch)
        )
        if split:
            yield pa.concat_batches([*pending, batch[:split]])
            pending = []
        pending.append(batch[split:])


class SeriesColumns:
    """Vectorised window operations on arrays of concatenated series, with NaN representing null."""

    def __init__(self, starts: np.ndarray, size: int) -> None:
        self.lengths = np.diff(starts, append=size)
        self.number = np.repeat(np.arange(len(starts)), self.lengths)
        self.earlier_rows = np.arange(size) - starts[self.number]
        self.later_rows = self.lengths[self.number] - self.earlier_rows - 1
        self._is_bound = np.append(self.earlier_rows == 0, True)

    def evaluate(
        self, features: Sequence[WindowFeature], sources: Mapping[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute ``features``, keyed by name. Consecutive ones of a source share rolling sums."""
        columns = {}
        for source, group in groupby(features, lambda feature: feature.source):
            source_features, values = list(group), sources[source]
            lengths = {
                feature.rows
                for feature in source_features
                if feature.kind.startswith("rolling")
            }
            frames = _SlidingFrames(values, self.number, lengths) if lengths else None
            for feature in source_features:
                if feature.kind == "lag":
                    columns[feature.name] = self.lag(values, feature.rows)
                elif feature.kind == "delta":
                    columns[feature.name] = (
                        values - self.lag(values, feature.rows)
                    ) / feature.rows
                else:
                    ddof = 1 if feature.kind == "rolling_std" else None
                    columns[feature.name] = frames.rolling(feature.rows, ddof)
        return columns

    def lag(
        self, values: np.ndarray, offset: int, default: np.ndarray | float = np.nan
    ) -> np.ndarray:
        return np.where(self.earlier_rows >= offset, np.roll(values, offset), default)

    def rolling(
        self, values: np.ndarray, window_size: int, ddof: int | None = None
    ) -> np.ndarray:
        """Return the rolling mean, or the rolling standard deviation if ``ddof`` is given."""
        return _SlidingFrames(values, self.number, [window_size]).rolling(
            window_size, ddof
        )

    def fill(self, values: np.ndarray, backward: bool) -> np.ndarray:
        missing = np.isnan(values)
        if not missing.any() or missing.all():
            return values
        # Each gap (a run of consecutive nulls within a series) is filled with a single value.
        is_run_boundary = self._is_bound.copy()
        is_run_boundary[1:-1] |= missing[1:] != missing[:-1]
        run_bounds = np.flatnonzero(is_run_boundary)
        is_gap = missing[run_bounds[:-1]]
        gap_start = run_bounds[:-1][is_gap]
        gap_stop = run_bounds[1:][is_gap]
        backfill_idx = (
            np.where(self._is_bound[gap_stop], gap_start, gap_stop)
            if backward
            else gap_start
        )
        fill_idx = np.where(self._is_bound[gap_start], backfill_idx, gap_start - 1)
        filled = values.copy()
        filled[missing] = values[fill_idx].repeat(gap_stop - gap_start)
        return filled


class _SlidingFrames:
    """Sliding window aggregates of one column for several window sizes, computed per series.

    Sums are incremental: a longer frame extends the sum of the shorter one with the same start.
    """

    def __init__(
        self, values: np.ndarray, series_ids: np.ndarray, lengths: Collection[int]
    ) -> None:
        # Pad the start of each series with nulls so that no frame crosses a series boundary.
        padding = max(lengths) - 1
        self._slots = np.arange(len(values)) + (series_ids + 1) * padding
        num_frames = self._slots[-1] + 1
        self._padded = np.full(num_frames + padding, np.nan)
        self._padded[self._slots] = values
        missing = np.isnan(self._padded)
        self._padded[missing] = 0
        self._known = (~missing).astype(np.min_scalar_type(padding + 1))
        self._steps = [slice(step, step + num_frames) for step in range(padding + 1)]

        # Sum in place and count in the smallest dtype to keep the working set in the CPU cache.
        count = np.zeros(num_frames, self._known.dtype)
        total = np.zeros(num_frames)
        self._moments: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for window_size, step in enumerate(self._steps, start=1):
            count += self._known[step]
            total += self._padded[step]
            if window_size in lengths:
                self._moments[window_size] = count.copy(), total / count

    def rolling(self, window_size: int, ddof: int | None) -> np.ndarray:
        (count, mean), frame_start = self._moments[window_size], self._slots - (
            window_size - 1
        )
        if ddof is None:
            return mean.take(frame_start)
        sum_squares = np.zeros_like(mean)
        term = np.empty_like(mean)
        weights = self._known.astype(float)
        for step in self._steps[:window_size]:
            np.subtract(self._padded[step], mean, out=term)
            term *= weights[step]
            term *= term
            sum_squares += term
        stddev = np.sqrt(sum_squares / (count - float(ddof)))
        return np.where(count > ddof, stddev, np.nan).take(frame_start)
