"""Atomic directory commits, the storage layer underlying the stores.

Each write is staged in a hidden directory and published by renaming it to ``commit=<n>``. A failed
job exposes no partial output, readers see a snapshot of the commits they listed, and only one of
two writers that start from the same commit succeeds. Published files are immutable.
Like streaming checkpoints, this requires a file system with atomic directory renames.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.runtime import resolve_hadoop_path


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


class CommitLog:
    """A log of numbered, immutable commit directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.published_here: list[int] = []
        self._marks: dict[int, list[str]] = {}

    def folder(self, number: int) -> str:
        return f"{self.path}/commit={number}"

    def numbers(self) -> list[int]:
        """Return the published commit numbers, oldest first."""
        return sorted(map(int, self._names(self.path, r"commit=(\d+)")))

    def latest(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max(self.numbers(), default=0)

    def marks(self, number: int) -> list[str]:
        """Return a commit's markers: the underscore-prefixed entries that data readers skip."""
        if number not in self._marks:
            self._marks[number] = self._names(self.folder(number), r"(_[\w-]+)")
        return self._marks[number]

    def expire(self, num_to_keep: int) -> None:
        """Delete all but the latest ``num_to_keep`` of the commits published by this instance."""
        while len(self.published_here) > num_to_keep:
            file_system, folder = resolve_hadoop_path(
                self.spark, self.folder(self.published_here.pop(0))
            )
            file_system.delete(folder, True)

    def _names(self, folder: str, pattern: str) -> list[str]:
        file_system, path = resolve_hadoop_path(self.spark, folder)
        if not file_system.exists(path):
            return []
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
        # Fetch the listing as one string, so it takes a single Py4J call for any number of commits.
        return re.findall(
            rf"/{pattern}[,}}]", apache.commons.lang3.ArrayUtils.toString(paths)
        )

    def draft(self) -> "Draft":
        """Begin the next commit. Call this before reading the state that the commit depends on."""
        return Draft(self, self.latest() + 1)


class Draft:
    """A staged commit. Write under ``folder``, then call ``publish`` inside the ``with`` block."""

    def __init__(self, commit_log: CommitLog, number: int) -> None:
        self._commits = commit_log
        self.number = number
        self.folder = f"{commit_log.path}/_drafts/{uuid.uuid4().hex}"

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_: object) -> None:
        file_system, staging_path = resolve_hadoop_path(
            self._commits.spark, self.folder
        )
        file_system.delete(staging_path, True)

    def mark(self, name: str) -> None:
        """Create an empty marker file to be listed by ``CommitLog.marks``."""
        file_system, marker_path = resolve_hadoop_path(
            self._commits.spark, f"{self.folder}/{name}"
        )
        file_system.create(marker_path).close()

    def publish(self) -> None:
        """Publish the commit atomically. Raises if another writer already published its number."""
        spark = self._commits.spark
        file_system, source = resolve_hadoop_path(spark, self.folder)
        _, target = resolve_hadoop_path(spark, self._commits.folder(self.number))
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        no_overwrite_options = spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 0
        )
        file_context = hadoop_fs.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(source, target, no_overwrite_options)
        self._commits.published_here.append(self.number)
