"""A Parquet table with one row per location and hour, with first-write-wins semantics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import MAX_TIMESTAMP, MIN_TIMESTAMP, utc_date
from hazecast.operators.spans import (
    BUCKET_COUNTS,
    Span,
    partition_in_spans,
    in_spans,
    location_bucket,
    find_affected_spans,
)
from hazecast.runtime import resolve_hadoop_path, session_setting, write_compact
from hazecast.schema import HOUR_KEY
from hazecast.sources.commits import CommitLog, Draft, create_empty_df

# Commit markers. The first holds tombstones for locations whose earlier rows are deleted. The
# second means the commit supersedes all earlier commits or, with a "-<n>" suffix, those from n on.
_CLEARED_MARKER = "_cleared"
_RESTART_MARKER = "_restart"
# Followed by the store's total row count as of this commit.
_TOTAL_MARKER_PREFIX = "_total-"

_PARTITION_COLUMNS = ("commit", "month", "bucket")
DEFAULT_BUCKETS = 4

# Compact recent commits once there are this many and none exceeds this fraction of their total size.
COMPACTION_COMMITS = 8
_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class InsertResult:
    """The number of rows inserted by a write, and those rows as read back from the store."""

    count: int
    rows: DataFrame


def _truncate_to_month(timestamp: Column) -> Column:
    return F.trunc(utc_date(timestamp), "month")


class HourlyStore:
    """Immutable hourly rows stored under ``<path>/commit=<n>/month=<first day>/bucket=<n>/``.

    A commit may contain any subset of the columns in ``schema``; missing columns read as null.
    Writes hash locations into ``buckets`` buckets. Reads support commits with any bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        if buckets not in BUCKET_COUNTS:
            raise ValueError(f"The number of buckets must be one of {BUCKET_COUNTS}.")
        self.buckets = buckets
        self.spark = spark
        self.schema = schema
        self.commits = CommitLog(spark, path)
        self._sizes: dict[int, int] = {}

    def read(
        self, since: datetime = MIN_TIMESTAMP, until: datetime = MAX_TIMESTAMP
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to an inclusive time range.

        The bounds prune month partitions and row groups. Later writes do not affect the result.
        """
        return self.during([Span(since, until)])

    def during(self, spans: Sequence[Span], as_of: int | None = None) -> DataFrame:
        """Read the spans' time ranges and buckets, at the latest commit or ``as_of`` a given one.

        All other partitions are pruned.
        """
        live_numbers = self.live_commits(as_of)
        span_filter = in_spans(F.col("datetime"), spans) & partition_in_spans(spans)
        return self._without_cleared(
            self._scan(live_numbers).where(span_filter), live_numbers
        ).drop(*_PARTITION_COLUMNS)

    def size(self) -> int:
        """Return the row count from commit metadata. A scan is only needed after a delete."""
        latest = self.commits.latest()
        for marker in self.commits.marks(latest):
            if marker.startswith(_TOTAL_MARKER_PREFIX):
                return int(marker.removeprefix(_TOTAL_MARKER_PREFIX))
        return self.read().count() if latest else 0

    def added_after(self, number: int, as_of: int | None = None) -> DataFrame | None:
        """Return the rows inserted after commit ``number``, up to the latest commit or ``as_of``.

        Return None if rows or commits were deleted in that range, which requires a full reload.
        """
        published_numbers = self.commits.numbers()
        new_numbers = range(
            number + 1,
            (max(published_numbers, default=0) if as_of is None else as_of) + 1,
        )
        if not set(new_numbers) <= set(published_numbers) or self._clearing(
            new_numbers
        ):
            return None
        markers = {
            commit: " ".join(self.commits.marks(commit)) for commit in new_numbers
        }
        return self._scan(
            [n for n in new_numbers if _RESTART_MARKER not in markers[n]]
        ).drop(*_PARTITION_COLUMNS)

    def live_commits(self, as_of: int | None = None) -> list[int]:
        """Return the commits that have not been superseded by compaction, oldest first."""
        live_numbers = []
        number = self.commits.latest() if as_of is None else as_of
        while number:
            live_numbers.insert(0, number)
            for marker in self.commits.marks(number):
                if marker.startswith(_RESTART_MARKER):
                    number = int(marker.partition("-")[2] or 1)
            number -= 1
        return live_numbers

    def insert_new(
        self,
        df: DataFrame,
        locations_to_clear: DataFrame | None = None,
        spanned_by: DataFrame | None = None,
    ) -> InsertResult:
        """Insert the rows of ``df``, unique by location and hour, that are not yet stored.

        Existing rows for ``locations_to_clear`` are deleted first, in the same commit. Only the
        days and buckets covered by ``df`` are read from the store. Finding them evaluates ``df``
        an extra time, unless ``spanned_by`` provides a cheaper DataFrame with the same keys.
        """
        with self.commits.draft() as draft:
            keys_df = df if spanned_by is None else spanned_by
            existing_df = self.during(
                find_affected_spans(keys_df) if draft.number > 1 else []
            )
            if locations_to_clear is not None:
                existing_df = existing_df.join(
                    self._clear(locations_to_clear, draft), "location", "left_anti"
                )
            new_df = df.join(existing_df, list(HOUR_KEY), "left_anti")
            return self._write(
                self._by_folder(new_df), draft, rewrites=locations_to_clear is not None
            )

    def with_absence(
        self, df: DataFrame, draft: Draft, replaced_locations: DataFrame | None = None
    ) -> DataFrame:
        """Add ``is_new``, true for keys not stored before ``draft`` or in ``replaced_locations``.

        This lookup is much cheaper before the feature columns have been added to the rows.
        ``df`` is evaluated once here to find its days and buckets.
        """
        spans = find_affected_spans(df) if draft.number > 1 else []
        existing_df = self.during(spans, draft.number - 1).select(
            *HOUR_KEY, F.lit(False).alias("is_new")
        )
        if replaced_locations is not None:
            existing_df = existing_df.join(
                replaced_locations.select("location").distinct(),
                "location",
                "left_anti",
            )
        return df.join(existing_df.distinct(), list(HOUR_KEY), "left").fillna(
            {"is_new": True}
        )

    def append(
        self, df: DataFrame, draft: Draft, locations_to_clear: DataFrame | None = None
    ) -> InsertResult:
        """Append rows that the caller verified to be new after opening ``draft``.

        The rows are not reshuffled, so partition them by location to minimize the file count.
        Existing rows for ``locations_to_clear`` are deleted first, in the same commit.
        """
        if locations_to_clear is not None:
            self._clear(locations_to_clear, draft)
        return self._write(df, draft, rewrites=locations_to_clear is not None)

    def compact(self) -> None:
        """Compact all commits into one, so that readers list and open fewer files."""
        with self.commits.draft() as draft:
            self._gather(self.read(), draft, _RESTART_MARKER)

    def merge_recent(self) -> None:
        """Compact the most recent commits into one if there are enough of similar size.

        When called after every write, this keeps both read and write amplification logarithmic
        in the number of writes. Large, older commits are not rewritten.
        """
        if self.commits.latest() < COMPACTION_COMMITS:
            return
        with self.commits.draft() as draft:
            candidates = self.live_commits()
            # A commit with tombstones must stay live to mask the rows in earlier commits.
            while len(candidates) >= COMPACTION_COMMITS and (
                self._clearing(candidates) or self._uneven(candidates)
            ):
                del candidates[0]
            if len(candidates) >= COMPACTION_COMMITS:
                self._gather(
                    self._scan(candidates).drop(*_PARTITION_COLUMNS),
                    draft,
                    f"{_RESTART_MARKER}-{candidates[0]}",
                )

    def _clear(self, locations: DataFrame, draft: Draft) -> DataFrame:
        tombstones_df = locations.select(
            "location", F.lit(draft.number).alias("cleared_in")
        )
        tombstones_df.distinct().write.parquet(
            f"{draft.folder}/{_CLEARED_MARKER}/locations"
        )
        return self._cleared([draft.folder])

    def _clearing(self, numbers: Sequence[int]) -> list[int]:
        return [
            number
            for number in numbers
            if _CLEARED_MARKER in self.commits.marks(number)
        ]

    def _uneven(self, numbers: Sequence[int]) -> bool:
        for number in set(numbers).difference(self._sizes):
            file_system, folder = resolve_hadoop_path(
                self.spark, self.commits.folder(number)
            )
            self._sizes[number] = file_system.getContentSummary(folder).getLength()
        sizes = [self._sizes[number] for number in numbers]
        return max(sizes) > _COMPACTION_RATIO * sum(sizes)

    def _gather(self, df: DataFrame, draft: Draft, marker: str) -> None:
        draft.mark(marker)
        draft.mark(f"{_TOTAL_MARKER_PREFIX}{self.size()}")
        self._write(self._by_folder(df), draft, rewrites=True)

    def _folders(self) -> dict[str, Column]:
        return {
            "month": _truncate_to_month(F.col("datetime")),
            "bucket": location_bucket(self.buckets),
        }

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by output partition. Adaptive query execution splits large partitions."""
        return df.withColumns(self._folders()).hint("rebalance", "month", "bucket")

    def _write(
        self, df: DataFrame, draft: Draft, rewrites: bool = False
    ) -> InsertResult:
        """Write ``df`` and publish the commit if it has rows or ``rewrites`` existing data."""
        partitioned_df = df.withColumns(self._folders())
        observation = Observation()
        observed_df = partitioned_df.observe(observation, F.count("*").alias("rows"))
        # Sort by day so readers can skip whole days, then by location and hour for compression.
        day = utc_date(F.col("datetime"))
        sorted_df = observed_df.sortWithinPartitions("month", "bucket", day, *HOUR_KEY)
        # Spark's default timestamp encoding has no statistics, which prevents data skipping.
        timestamp_setting = (
            "spark.sql.parquet.outputTimestampType",
            "TIMESTAMP_MICROS",
        )
        with session_setting(df.sparkSession, *timestamp_setting):
            write_compact(
                sorted_df, draft.folder, mode="append", partitionBy=["month", "bucket"]
            )
        row_count = observation.get["rows"]
        if row_count and not rewrites:
            draft.mark(f"{_TOTAL_MARKER_PREFIX}{self.size() + row_count}")
        if row_count or rewrites:
            draft.publish()
        return InsertResult(
            row_count,
            self._scan([draft.number] if row_count else []).drop(*_PARTITION_COLUMNS),
        )

    def _scan(self, numbers: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, commit int, month date, bucket int"
        if not numbers:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.commits.path)
        return reader.parquet(*map(self.commits.folder, numbers))

    def _cleared(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema("location string, cleared_in int")
        return reader.parquet(
            *(f"{folder}/{_CLEARED_MARKER}/locations" for folder in folders)
        )

    def _without_cleared(self, df: DataFrame, live_numbers: Sequence[int]) -> DataFrame:
        folders = list(map(self.commits.folder, self._clearing(live_numbers)))
        if not folders:
            return df
        tombstones_df = self._cleared(folders).withColumnRenamed(
            "location", "cleared_location"
        )
        is_deleted = F.expr("location = cleared_location AND commit < cleared_in")
        return df.join(tombstones_df, is_deleted, "left_anti")
