"""Track the days and locations a batch affects, for partition pruning when reading history."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import (
    MAX_TIMESTAMP,
    MIN_TIMESTAMP,
    MICROS_PER_DAY,
    from_micros,
    in_time_range,
    utc_date,
)
from hazecast.schema import HOUR_KEY

# Locations hash into a fixed number of slots, and a table groups the slots into buckets.
NUM_SLOTS = 256
BUCKET_COUNTS = tuple(2**power for power in range(NUM_SLOTS.bit_length()))

# Above this limit the closest spans are merged, which scans more data but never misses rows.
_MAX_SPANS = 32


class Span(NamedTuple):
    """An inclusive time range for the locations that hash to ``slots``."""

    since: datetime = MIN_TIMESTAMP
    until: datetime = MAX_TIMESTAMP
    slots: frozenset[int] = frozenset(range(NUM_SLOTS))


def location_bucket(num_buckets: int) -> Column:
    """Return a row's bucket ID, offset by ``num_buckets`` so different bucket counts can coexist.

    This uses Spark's shuffle hash, so each task writes to few buckets when the data is partitioned
    by location.
    """
    return F.expr(f"{num_buckets} + pmod(hash(location), {num_buckets})")


def get_time_span(df: DataFrame, column: str = "datetime") -> Span | None:
    """Return the minimum and maximum timestamp in ``column``, or None if there are none."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return (
        None
        if min_micros is None
        else (from_micros(min_micros), from_micros(max_micros))
    )


def day_and_slot(column: str = "datetime") -> Column:
    """Encode a row's UTC day and location slot as one integer.

    Its cardinality is bounded by the date range, regardless of the number of rows.
    """
    day = F.unix_date(utc_date(F.col(column))).cast("bigint")
    return day * NUM_SLOTS + F.expr(f"pmod(hash(location), {NUM_SLOTS})")


def build_spans(day_slots: Iterable[int]) -> list[Span]:
    """Build sorted spans covering the ``day_and_slot`` values, splitting at the largest gaps."""
    slots_by_day = defaultdict(set)
    for day_slot in day_slots:
        slots_by_day[day_slot // NUM_SLOTS].add(day_slot % NUM_SLOTS)
    days = sorted(slots_by_day)
    gaps = {i: days[i] - days[i - 1] for i in range(1, len(days))}
    largest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_SPANS - 1]
    boundaries = sorted(
        {0, len(days), *(i for i in largest_gap_indices if gaps[i] > 1)}
    )
    return [
        Span(
            from_micros(days[start] * MICROS_PER_DAY),
            from_micros((days[stop - 1] + 1) * MICROS_PER_DAY - 1),
            frozenset().union(*map(slots_by_day.get, days[start:stop])),
        )
        for start, stop in pairwise(boundaries)
    ]


def find_affected_spans(df: DataFrame, column: str = "datetime") -> list[Span]:
    """Return the spans that cover all rows of ``df``."""
    day_slots = df.select(day_and_slot(column).alias("cell")).distinct().toArrow()
    return build_spans(day_slots["cell"].drop_null().to_pylist())


def extend_spans_back(spans: Sequence[Span], lookback_hours: int) -> list[Span]:
    """Move the start of each span back by ``lookback_hours``."""
    return [
        span._replace(since=span.since - timedelta(hours=lookback_hours))
        for span in spans
    ]


def get_enclosing_span(spans: Sequence[Span]) -> Span:
    """Return the smallest single span that covers all of ``spans``."""
    since, until, slots = zip(*spans)
    return Span(min(since), max(until), frozenset().union(*slots))


def in_spans(timestamp: Column, spans: Sequence[Span]) -> Column:
    """Build a filter for timestamps in any of the spans. Supports Parquet predicate pushdown."""
    return reduce(
        or_,
        (in_time_range(timestamp, span.since, span.until) for span in spans),
        F.lit(False),
    )


def partition_in_spans(spans: Sequence[Span]) -> Column:
    """Build a filter for the ``month`` and ``bucket`` partitions that overlap any of the spans.

    ``month`` holds the first day of the month.
    """

    def build_predicate(span: Span) -> str:
        buckets = {
            count + slot % count for count in BUCKET_COUNTS for slot in span.slots
        }
        conditions = [
            (
                f"bucket IN {tuple(sorted(buckets))}"
                if len(span.slots) < NUM_SLOTS
                else "true"
            )
        ]
        if span.since > MIN_TIMESTAMP:
            conditions.append(f"month >= DATE '{span.since.astimezone(UTC):%Y-%m-01}'")
        if span.until < MAX_TIMESTAMP:
            conditions.append(f"month <= DATE '{span.until.astimezone(UTC):%Y-%m-%d}'")
        return " AND ".join(conditions)

    return F.expr(" OR ".join(map(build_predicate, spans)) or "false")


def get_keys_in_spans(history_df: DataFrame, spans: Sequence[Span]) -> DataFrame:
    """Return the distinct location-hour keys in the spans, pushing the time filter to the scan."""
    return (
        history_df.where(in_spans(F.col("datetime"), spans))
        .select(*HOUR_KEY)
        .distinct()
    )
