"""Shared streaming job logic: reading landed files, checkpointing, and replaying archives.

Data can arrive arbitrarily late, and locations lag each other by days, so no watermark could
expire state without losing rows. The jobs keep state by key in Spark's state store, or in tables
from which a micro-batch reads only the days and buckets that it touches. Every write is idempotent
by content, so Spark can safely replay a batch after a failure.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hazecast.runtime import SHARED_WORKERS_CONF, create_scratch_dir, session_settings
from hazecast.sources.tables import split_by_id_range
from hazecast.streaming.monitor import BatchMonitor

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
ROCKSDB_STATE_CONF = SHARED_WORKERS_CONF | {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files with ``schema`` from a landing directory.

    Files land in the order of the id column ``order``, but rows may come in any order within a
    micro-batch. The checkpoint and the job's own tables are stored under ``folder``; a job
    restarted on the same folder resumes from its checkpoint. Set ``max_batch_bytes`` to process
    a backlog in several micro-batches, oldest files first.
    """

    schema: str
    order: str
    max_batch_bytes: int | None = None
    # Spark SQL settings applied when the streaming query starts.
    sql_settings: Mapping[str, str] = SHARED_WORKERS_CONF

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.monitor = BatchMonitor(spark, f"{type(self).__name__}-{uuid.uuid4().hex}")

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch from ``source`` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def source(self, *landing_dirs: str) -> DataFrame:
        """Return the input stream. Most jobs read a single landing directory."""
        (landing_dir,) = landing_dirs
        reader = self.spark.readStream.schema(self.schema)
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(landing_dir)

    def start(self, *landing_dirs: str, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``.

        Without an interval, the query processes the files available now and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.source(*landing_dirs).writeStream.foreachBatch(
            self._process_tagged
        )
        writer = writer.queryName(self.monitor.name).trigger(**trigger)
        with session_settings(self.spark, self.sql_settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def run(self, *landing_dirs: str, every: str | None = None) -> None:
        """Start the job and await termination, with ``monitor`` reporting on every batch."""
        self.spark.streams.addListener(self.monitor)
        try:
            self.start(*landing_dirs, every=every).awaitTermination()
            self.monitor.await_reports()
        finally:
            self.spark.streams.removeListener(self.monitor)

    def _process_tagged(self, batch_df: DataFrame, batch_id: int) -> None:
        sc = self.spark.sparkContext
        tag = self.monitor.job_tag(batch_id)
        sc.addJobTag(tag)
        try:
            self.process(batch_df)
        finally:
            sc.removeJobTag(tag)


def replay(job: StreamJob, *tables: DataFrame, num_batches: int = 2) -> DataFrame:
    """Stream archived tables through ``job`` in id order, and return its result.

    Archive files are unordered, so each table is rewritten to a landing directory as
    ``num_batches`` id ranges of roughly equal size. The job resumes from its checkpoint for each
    range.
    """
    scratch_dir = create_scratch_dir(job.spark, "landing")
    landing_dirs = [f"{scratch_dir}/{i}" for i in range(len(tables))]
    columns = StructType.fromDDL(job.schema).names
    splits = [
        split_by_id_range(df.selectExpr(*columns), job.order, num_batches)
        for df in tables
    ]
    for batch_dfs in zip(*splits):
        for batch_df, landing_dir in zip(batch_dfs, landing_dirs):
            batch_df.write.mode("append").parquet(landing_dir)
        job.run(*landing_dirs)
    return job.result()
