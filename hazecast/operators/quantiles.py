"""Compute quantiles of many columns over a whole table without a global sort.

Spark's exact ``percentile`` gathers every distinct value of a column in one task. This module
refines histograms iteratively instead. Tasks bucket their values by bit prefix, the counts are
shuffled by column and summed, and the next pass considers only the buckets that contain a target
rank. That takes two or three passes for a million rows and never more than six. Only bounded-size
histograms are shuffled, and only each column's search state is collected to the driver.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.matrices import to_columns
from hazecast.runtime import session_setting, register_pickle_by_value

register_pickle_by_value(__name__)

QUARTILES = (0.25, 0.5, 0.75)

WeightFunc = Callable[[pa.RecordBatch], np.ndarray]

# The first pass ignores a double's low 45 bits, which leaves 128 buckets per power of two.
_FIRST_SHIFT = 45
_BITS_PER_PASS = 10
_MIN_MERGE_SIZE = 4096
# Approximate number of partial histograms per column that one task merges.
FAN_IN = 256

# Row indices of a histogram matrix, which has one column per bucket in ascending order.
_LOW = 0
_HIGH = 1
_CELLS = 2
_WEIGHTS = slice(3, None)

_COLUMN_ARRAYS_SCHEMA = "column bigint, arrays binary"
# The number of partial histograms grows with the table, so cap how many a worker gets per batch.
_SMALL_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


@dataclass(frozen=True)
class Quantiles:
    """Quantile results: ``counts[weighting, column]`` and ``values[weighting, column, probability]``.

    The quantiles of an empty column are NaN.
    """

    counts: np.ndarray
    values: np.ndarray


def compute_column_quantiles(
    df: DataFrame,
    vector_sizes: Mapping[str, int],
    weights: Sequence[Column | WeightFunc],
    probabilities: Sequence[float] = QUARTILES,
    rank_error: float | np.ndarray = 0.0,
    sortable: int = 100_000,
    tasks: int | None = None,
) -> Quantiles:
    """Compute interpolated quantiles for each element of the vector columns in ``vector_sizes``.

    Each entry of ``weights`` is a separate weighting that gives every row an integer frequency.
    Nulls are ignored. The result is exact by default. A nonzero ``rank_error`` lets the search stop
    at a value within that relative rank error, which saves passes over a large table. The error
    can be set per ``[weighting, probability]``.

    A bucket of at most ``sortable`` values is resolved by counting each distinct value. ``df`` is
    scanned once per pass, so it should be cached or materialized. If ``tasks`` (the number of tasks
    per scan) is given and all weights are functions of a batch, ``df`` only needs to support
    ``columns``, ``select`` and ``mapInArrow``.
    """
    named_weights = {f"weight_{i}": weight for i, weight in enumerate(weights)}
    weight_columns = {
        name: w for name, w in named_weights.items() if isinstance(w, Column)
    }
    df = df.select(
        *df.columns, *(w.cast("double").alias(n) for n, w in weight_columns.items())
    )
    if len(weight_columns) == len(named_weights):
        df = df.select(*vector_sizes, *weight_columns)
    weights = [
        itemgetter(name) if name in weight_columns else w
        for name, w in named_weights.items()
    ]
    initial_search = _Search.over_everything(len(weights), probabilities)
    searches = dict.fromkeys(range(sum(vector_sizes.values())), initial_search)
    pending = searches
    tasks = df.rdd.getNumPartitions() if tasks is None else tasks
    while pending:
        partials_df = _count(df, vector_sizes, weights, pending)
        partials_df = _tree_merge_histograms(partials_df, pending, tasks)
        refined = _refine_searches(
            partials_df, pending, np.asarray(rank_error), sortable
        )
        searches = searches | refined
        pending = {
            column: search for column, search in refined.items() if len(search.lows)
        }
    counts = np.stack([search.counts for search in searches.values()], axis=1)
    bounds = np.stack([search.found for search in searches.values()], axis=1)
    positions = np.asarray(probabilities) * (counts[..., None] - 1)
    return Quantiles(counts, interpolate(bounds[..., 0], bounds[..., 1], positions))


def compute_row_quantiles(values: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Return exact quantiles of an in-memory matrix as ``[row, probability]``, ignoring NaN."""
    sorted_values = np.sort(values, axis=1)
    counts = (~np.isnan(values)).sum(axis=1, keepdims=True)
    positions = probabilities * np.maximum(counts - 1, 0)
    lower, upper = (
        np.take_along_axis(sorted_values, ranks.astype(int), axis=1)
        for ranks in (np.floor(positions), np.ceil(positions))
    )
    return interpolate(lower, upper, positions)


def interpolate(
    lower: np.ndarray, upper: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Linearly interpolate values at fractional ranks from those at the adjacent integer ranks."""
    fraction = positions % 1
    with np.errstate(invalid="ignore"):
        return np.where(
            lower == upper, lower, lower * (1 - fraction) + upper * fraction
        )


@dataclass(frozen=True)
class _Search:
    """Search state for one column's values at ``ranks[weighting, probability, side]``.

    Values not yet ``found`` lie in the ranges from ``lows`` to ``highs``, and their ranks are
    relative to the values in those ranges. The next pass buckets each range by bit prefix,
    ignoring the low ``shifts`` bits.
    """

    probabilities: Sequence[float]
    counts: np.ndarray
    found: np.ndarray
    ranks: np.ndarray | None
    lows: np.ndarray
    highs: np.ndarray
    shifts: np.ndarray
    passes: int = 0

    @classmethod
    def over_everything(
        cls, num_weightings: int, probabilities: Sequence[float]
    ) -> "_Search":
        counts = np.zeros(num_weightings, dtype=np.int64)
        found = np.full((num_weightings, len(probabilities), 2), np.nan)
        full_range = np.array([-np.inf]), np.array([np.inf]), np.array([_FIRST_SHIFT])
        return cls(probabilities, counts, found, None, *full_range)

    def histogram(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero((values >= self.lows[0]) & (values <= self.highs[-1]))
        indices = indices[np.argsort(values[indices])]
        range_counts = np.diff(
            values[indices].searchsorted(self.lows), append=len(indices)
        )
        indices = indices[values[indices] <= np.repeat(self.highs, range_counts)]
        # Adding zero normalizes -0.0, which has a different bit pattern, to 0.0.
        sorted_values = values[indices] + 0.0
        return self._pool(
            sorted_values,
            sorted_values,
            [np.ones(len(indices)), *(w[indices] for w in weights)],
        )

    def merge(self, histograms: Sequence[np.ndarray]) -> np.ndarray:
        combined = np.hstack(histograms)
        lows, highs, *counts = combined.take(np.argsort(combined[_LOW]), axis=1)
        return self._pool(lows, highs, counts)

    def _pool(
        self, lows: np.ndarray, highs: np.ndarray, counts: list[np.ndarray]
    ) -> np.ndarray:
        """Aggregate sorted intervals into a histogram. No interval may cross a bucket boundary."""
        shifts = np.repeat(
            self.shifts, np.diff(lows.searchsorted(self.lows), append=len(lows))
        )
        buckets = lows.view(np.int64) >> shifts << shifts
        starts = np.flatnonzero(np.append(len(lows) > 0, buckets[1:] != buckets[:-1]))
        totals = [np.add.reduceat(count, starts) for count in counts]
        return np.array([lows[starts], np.maximum.reduceat(highs, starts), *totals])

    def narrow(
        self, histogram: np.ndarray, rank_error: np.ndarray, sortable: int
    ) -> "_Search":
        """Return the next search state, given the merged ``histogram`` of the whole table."""
        weights, counts, ranks = histogram[_WEIGHTS], self.counts, self.ranks
        if ranks is None:
            counts = weights.sum(axis=1).astype(np.int64)
            positions = np.outer(counts - 1, self.probabilities)
            ranks = np.stack([np.floor(positions), np.ceil(positions)], axis=-1)
        pending = np.isnan(self.found) & (counts > 0)[:, None, None]
        cum_weights = weights.cumsum(axis=1)
        bucket_idx = pending * np.array(
            [a.searchsorted(r, "right") for a, r in zip(cum_weights, ranks)]
        )
        weighting_idx = np.arange(len(weights))[:, None, None]
        bucket_weight = weights[weighting_idx, bucket_idx]
        tolerance = rank_error[..., None] * counts[weighting_idx]
        is_single_value = histogram[_LOW, bucket_idx] == histogram[_HIGH, bucket_idx]
        resolved = pending & ((bucket_weight <= tolerance) | is_single_value)

        # For approximate quantiles, the first split makes only a few times the sub-buckets needed.
        use_coarse_split = (tolerance > 0) & (self.ranks is None)
        required_splits = np.where(
            use_coarse_split, 4 * bucket_weight / np.maximum(tolerance, 1), np.inf
        )
        num_splits = np.zeros(histogram.shape[1])
        np.maximum.at(
            num_splits,
            bucket_idx[pending & ~resolved],
            required_splits[pending & ~resolved],
        )
        is_active = num_splits > 0
        num_splits = num_splits[num_splits > 0]
        pruned_weights = np.where(is_active, 0, weights).cumsum(axis=1)
        lows, highs, value_counts = histogram[: _CELLS + 1, is_active].copy()
        differing_bits = (lows.view(np.int64) ^ highs.view(np.int64)).tolist()
        split_bits = np.ceil(np.log2(num_splits)).clip(max=_BITS_PER_PASS).astype(int)
        shifts = (
            np.array([bits.bit_length() for bits in differing_bits], dtype=int)
            - split_bits
        )
        return replace(
            self,
            counts=counts,
            found=np.where(resolved, histogram[_LOW, bucket_idx], self.found),
            ranks=ranks - pruned_weights[weighting_idx, bucket_idx],
            lows=lows,
            highs=highs,
            shifts=np.where(
                value_counts <= num_splits.clip(max=sortable), 0, shifts.clip(0)
            ),
            passes=self.passes + 1,
        )


class _HistogramMerger:
    """Accumulates one column's histograms, merging them whenever the buffer doubles in size."""

    def __init__(self, search: _Search) -> None:
        self.search = search
        self._parts: list[np.ndarray] = []
        self._unmerged = 0

    def add(self, histogram: np.ndarray) -> None:
        self._parts.append(histogram)
        self._unmerged += histogram.shape[1]
        if self._unmerged > max(_MIN_MERGE_SIZE, self._parts[0].shape[1]):
            self._parts, self._unmerged = [self.histogram()], 0

    def histogram(self) -> np.ndarray:
        return self.search.merge(self._parts)


class _HistogramBuilder:
    """Builds one column's histogram from a task's batches.

    The first two passes process most values, so they index buckets directly by bit pattern instead
    of sorting: the prefix selects a range, and the next bits select a bucket within it. Values
    outside the ranges, or in a range split too finely for direct indexing, go to two placeholder
    buckets at the front.
    """

    def __init__(self, search: _Search) -> None:
        self._total = _HistogramMerger(search)
        # The first pass starts with no ranges and adds one for each new bit prefix it encounters.
        known_ranges = slice(None if search.passes else 0)
        bound_bits = np.array(
            [search.lows[known_ranges], search.highs[known_ranges]]
        ).view(np.int64)
        first, last = np.sort(bound_bits >> search.shifts[known_ranges], axis=0)
        is_direct = (search.passes == 1) & (last - first < 2**_BITS_PER_PASS)
        sizes = np.where(is_direct, last - first + 1, 0)
        self._leads = bound_bits[0] >> _FIRST_SHIFT
        self._by_sorting = np.append(False, ~is_direct)
        self._shifts = np.append(
            63, np.where(is_direct, search.shifts[known_ranges], 63)
        )
        self._offsets = np.append(
            1, np.where(is_direct, 2 + sizes.cumsum() - sizes - first, 1)
        )
        self._buckets = self._empty(2 + sizes.sum())

    def add(self, values: np.ndarray, weights: np.ndarray, lookup: np.ndarray) -> None:
        """Add a batch. ``lookup`` is a scratch array indexed by prefix, all zeros on entry and exit."""
        search, values = self._total.search, values + 0.0
        bits = values.view(np.int64)
        prefixes = bits >> _FIRST_SHIFT
        range_ids = self._ranges(prefixes, lookup)
        if not search.passes and not range_ids.all():
            self._open(np.unique(prefixes[range_ids == 0]))
            range_ids = self._ranges(prefixes, lookup)
        if self._by_sorting.any():
            indices = np.flatnonzero(self._by_sorting.take(range_ids))
            self._total.add(
                search.histogram(values[indices], weights.take(indices, axis=1))
            )
        if self._buckets.shape[1] > 2:
            bucket_idx = (bits >> self._shifts.take(range_ids)) + self._offsets.take(
                range_ids
            )
            with np.errstate(invalid="ignore"):
                np.minimum.at(self._buckets[_LOW], bucket_idx, values)
                np.maximum.at(self._buckets[_HIGH], bucket_idx, values)
            for sums, increments in zip(self._buckets[_CELLS:], [1.0, *weights]):
                np.add.at(sums, bucket_idx, increments)

    def histogram(self) -> np.ndarray:
        """Return the histogram of all batches. Must be called only once."""
        buckets = self._buckets[:, 2:]
        # Filter out empty and NaN buckets.
        self._total.add(buckets[:, buckets[_LOW] <= buckets[_HIGH]])
        return self._total.histogram()

    def _ranges(self, prefixes: np.ndarray, lookup: np.ndarray) -> np.ndarray:
        lookup[self._leads] = np.arange(1, len(self._leads) + 1)
        range_ids = lookup.take(prefixes)
        lookup[self._leads] = 0
        return range_ids

    def _open(self, prefixes: np.ndarray) -> None:
        bucket_idx = self._buckets.shape[1] + np.arange(len(prefixes))
        self._leads = np.append(self._leads, prefixes)
        self._shifts = np.append(self._shifts, np.full(len(prefixes), _FIRST_SHIFT))
        self._offsets = np.append(self._offsets, bucket_idx - prefixes)
        self._buckets = np.hstack([self._buckets, self._empty(len(prefixes))])

    def _empty(self, num_buckets: int) -> np.ndarray:
        histogram = np.zeros(
            (_WEIGHTS.start + len(self._total.search.counts), num_buckets)
        )
        histogram[_LOW], histogram[_HIGH] = np.inf, -np.inf
        return histogram


def _count(
    df: DataFrame,
    vector_sizes: Mapping[str, int],
    weight_funcs: Sequence[WeightFunc],
    searches: Mapping[int, _Search],
) -> DataFrame:
    """Build one partial histogram per task and pending column."""

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builders: dict[int, _HistogramBuilder] = {}
        lookup = np.zeros(2 ** (64 - _FIRST_SHIFT), np.intp)
        for batch in batches:
            columns = list(
                chain(*(to_columns(batch[name], n) for name, n in vector_sizes.items()))
            )
            weights = np.array(
                [np.asarray(weight_func(batch)) for weight_func in weight_funcs], float
            )
            builders = builders or {
                column: _HistogramBuilder(search) for column, search in searches.items()
            }
            for column, builder in builders.items():
                builder.add(columns[column], weights, lookup)
        # Emit one at a time; a single batch would hold three extra copies of every histogram.
        for column in list(builders):
            yield _to_record_batch({column: builders.pop(column).histogram()})

    return df.mapInArrow(build_histograms, _COLUMN_ARRAYS_SCHEMA)


def _tree_merge_histograms(
    partials_df: DataFrame, searches: Mapping[int, _Search], tasks: int
) -> DataFrame:
    """Merge the histograms from ``tasks`` tasks until at most ``FAN_IN`` per column remain."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch({column: merged})
            for column, merged in _sum_histograms_by_column(batches, searches)
        )

    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        repartitioned_df = partials_df.repartitionById(tasks, F.spark_partition_id())
        partials_df = repartitioned_df.sortWithinPartitions("column").mapInArrow(
            merge_partition, _COLUMN_ARRAYS_SCHEMA
        )
    return partials_df


def _sum_histograms_by_column(
    batches: Iterable[pa.RecordBatch], searches: Mapping[int, _Search]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each column with its merged histogram. The input must be sorted by column."""
    rows = (row for b in batches for row in zip(b["column"].to_pylist(), b["arrays"]))
    for column, group in groupby(rows, itemgetter(0)):
        merger = _HistogramMerger(searches[column])
        for _, serialized in group:
            merger.add(pickle.loads(serialized.as_buffer()))
        yield column, merger.histogram()


def _refine_searches(
    partials_df: DataFrame,
    searches: Mapping[int, _Search],
    rank_error: np.ndarray,
    sortable: int,
) -> dict[int, _Search]:
    """Merge each column's histograms and advance its search by one pass."""

    def refine_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column, merged in _sum_histograms_by_column(batches, searches):
            if merged.size:
                yield _to_record_batch(
                    {
                        column: vars(
                            searches[column].narrow(merged, rank_error, sortable)
                        )
                    }
                )

    sorted_df = partials_df.repartition("column").sortWithinPartitions("column")
    with session_setting(partials_df.sparkSession, *_SMALL_BATCH_CONF):
        refined = sorted_df.mapInArrow(
            refine_partition, _COLUMN_ARRAYS_SCHEMA
        ).collect()
    return {
        column: _Search(**pickle.loads(serialized)) for column, serialized in refined
    }


def _to_record_batch(values_by_column: Mapping[int, object]) -> pa.RecordBatch:
    serialized = [pickle.dumps(value) for value in values_by_column.values()]
    return pa.record_batch({"column": list(values_by_column), "arrays": serialized})
