"""Versioned tables that hold current state, such as models or live forecasts."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.runtime import run_concurrently, parquet_writer
from hazecast.sources.commits import CommitLog, create_empty_df

# A keyed table writes a full snapshot once per this many versions; the others are deltas.
FULL_SNAPSHOT_INTERVAL = 24


def merge_writes(
    writes_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge writes into one row per key, taking each field's last non-null value by ``order_col``.

    Writes with a null key are ignored.
    """
    latest_values = [
        F.expr(f"max_by(`{name}`, if(`{name}` IS NULL, NULL, `{order_col}`))").alias(
            name
        )
        for name in writes_df.columns
        if name not in keys
    ]
    return writes_df.dropna(subset=list(keys)).groupBy(*keys).agg(*latest_values)


def publish_tables(tables: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Commit related tables together as the next version under ``path``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    commits = CommitLog(spark, path)
    with commits.draft() as draft:
        writes = [
            partial(df.write.parquet, f"{draft.folder}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, writes)
        draft.publish()
    return {
        name: spark.read.schema(df.schema).parquet(
            f"{commits.folder(draft.number)}/{name}"
        )
        for name, df in tables.items()
    }


class SnapshotTable:
    """A Parquet table that writes a new snapshot version on every change. Readers see the latest.

    If ``keep`` is set, each version written by this instance expires once the instance has
    written that many newer ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int | None = None
    ) -> None:
        self.keep = keep
        self.spark = spark
        self.schema = schema
        self.commits = CommitLog(spark, path)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest. Later commits do not affect the result."""
        version = self.commits.latest() if version is None else version
        if version == 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.commits.folder(version))

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the current rows and publish the result as the next version."""
        with self.commits.draft() as draft:
            parquet_writer(transform(self.read(draft.number - 1))).save(draft.folder)
            draft.publish()
        if self.keep:
            self.commits.expire(self.keep)

    def replace(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Write ``updates_df``, replacing all existing rows with matching ``keys``."""
        recency_rank = F.rank().over(Window.partitionBy(*keys).orderBy("age"))

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            if not existing_df.inputFiles():
                return updates_df
            combined_df = updates_df.withColumn("age", F.lit(0)).unionByName(
                existing_df.withColumn("age", F.lit(1))
            )
            return (
                combined_df.withColumn("rank", recency_rank)
                .where("rank = 1")
                .drop("age", "rank")
            )

        self.update(merge_updates)

    def upsert(self, writes_df: DataFrame, keys: Sequence[str], order_col: str) -> None:
        """Upsert ``writes_df`` field by field; a null leaves the stored value unchanged.

        Each row stores the ``order_col`` value of its last write, so replays are idempotent.
        """
        self.update(
            lambda existing_df: merge_writes(
                writes_df.unionByName(existing_df), keys, order_col
            )
        )


class KeyedTable:
    """A merge-on-read Parquet table in which a change writes only the affected ``keys``.

    Readers take each key from the latest version that contains it. Periodic full snapshots bound
    the number of versions they open. A row for which ``live_condition`` is false is a tombstone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        live_condition: str = "true",
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.live = live_condition
        self.commits = CommitLog(spark, path)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those whose key appears in ``keys_df``."""
        if not (latest := self.commits.latest()):
            return create_empty_df(self.spark, self.schema)
        versions = range(latest - (latest - 1) % FULL_SNAPSHOT_INTERVAL, latest + 1)
        reader = self.spark.read.schema(f"{self.schema}, commit int")
        reader = reader.option("basePath", self.commits.path)
        df = reader.parquet(*map(self.commits.folder, versions))
        if keys_df is not None:
            df = df.join(keys_df.select(self.keys), self.keys, "left_semi")
        return (
            self._newest(df)
            if len(versions) > 1
            else df.where(self.live).drop("commit")
        )

    def replace(self, df: DataFrame) -> None:
        """Write ``df``, replacing existing rows with matching keys. ``df`` is evaluated once."""
        with self.commits.draft() as draft:
            if draft.number > 1 and (draft.number - 1) % FULL_SNAPSHOT_INTERVAL == 0:
                existing_df = self.read().withColumn("commit", F.lit(0))
                df = self._newest(
                    df.withColumn("commit", F.lit(1)).unionByName(existing_df)
                )
            parquet_writer(df).save(draft.folder)
            draft.publish()
        # Retain the previous snapshot interval's versions for in-flight readers.
        self.commits.expire(2 * FULL_SNAPSHOT_INTERVAL)

    def _newest(self, df: DataFrame) -> DataFrame:
        windowed_df = df.withColumn(
            "newest", F.max("commit").over(Window.partitionBy(self.keys))
        )
        return (
            windowed_df.where("commit = newest")
            .where(self.live)
            .drop("commit", "newest")
        )
