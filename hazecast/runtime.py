"""Spark session helpers and shared scratch storage for intermediate tables."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")
WriteFn = Callable[[DataFrame, str], None]

# Spark gives each streaming query its own session. With artifact isolation enabled, each would
# start new Python workers and recompile all generated code.
SHARED_WORKERS_CONF = {"spark.sql.artifact.isolation.enabled": "false"}
# Without this, a finished query's shuffle files remain until the driver runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum file or shuffle input for a small task. Sorting it takes ten times as much memory.
_TASK_BYTES = 16 << 20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Readings are three to four times larger in a shuffle than in Parquet.
_SHUFFLE_GROWTH_FACTOR = 4

# Maps (session ID, config key) to the original value followed by the active overrides.
_setting_overrides: dict[tuple[str, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def build_session(app_name: str = "hazecast") -> SparkSession:
    """Build the session for a scheduled job. Master, memory and partitions are set on submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=SHARED_WORKERS_CONF)
        .getOrCreate()
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_small_df(
    spark: SparkSession, records: Iterable[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as statistics or a model."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(list(records), arrow_schema))


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    java_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return java_path.getFileSystem(spark._jsc.hadoopConfiguration()), java_path


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    Clusters must set it in ``spark.checkpoint.dir``. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazecast-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def parquet_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that falls back early from dictionary encoding.

    Dictionary encoding would otherwise dominate the write time for measurement columns.
    """
    return frame.write.format("parquet").option("parquet.dictionary.page.size", 8192)


def _write_fast(frame: DataFrame, folder: str) -> None:
    parquet_writer(frame).save(folder)


def write_compact(frame: DataFrame, folder: str, **options: Any) -> None:
    """Write a large table with zstd compression and clean up its shuffle files."""
    with session_settings(frame.sparkSession, SHUFFLE_CLEANUP_CONF):
        parquet_writer(frame).option("compression", "zstd").save(folder, **options)


def write_in_small_tasks(frame: DataFrame, folder: str, **options: Any) -> None:
    """Run ``write_compact`` with small partitions, for a plan that sorts wide rows.

    With Spark's default partition sizes, tasks exceed their memory and each sort spills the whole
    table. Here the task count grows with the input while the task size stays bounded. Session
    settings that already give smaller partitions are preserved.
    """
    spark = frame.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_settings = {
        key: str(min(parse_bytes(spark.conf.get(key)), _TASK_BYTES))
        for key in _PARTITION_SIZE_KEYS
    }
    configured_partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        int(configured_partitions),
        _SHUFFLE_GROWTH_FACTOR * _get_input_size_bytes(frame) // _TASK_BYTES,
    )
    with session_settings(
        spark, size_settings | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    ):
        write_compact(frame, folder, **options)


def _get_input_size_bytes(frame: DataFrame) -> int:
    """Return the total size of the file-based relations in the plan of ``frame``."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    return sum(
        node.relation().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )


def write_small_row_groups(
    frame: DataFrame, folder: str, write: Callable[..., None] = write_compact
) -> None:
    """Write large, already compressed rows with only a few rows per row group."""
    row_group_options = {
        "parquet.block.size": 2 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    write(frame, folder, compression="none", **row_group_options)


def materialize(
    frame: DataFrame, label: str, write: WriteFn = _write_fast
) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so it is computed only once."""
    return _write_and_read(frame, create_scratch_dir(frame.sparkSession, label), write)


@contextmanager
def temporary_table(
    frame: DataFrame, label: str, write: WriteFn = _write_fast
) -> Iterator[DataFrame]:
    """Materialize a large table and delete its files when the context exits."""
    folder = create_scratch_dir(frame.sparkSession, label)
    try:
        yield _write_and_read(frame, folder, write)
    finally:
        file_system, path = resolve_hadoop_path(frame.sparkSession, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def _write_and_read(frame: DataFrame, folder: str, write: WriteFn) -> DataFrame:
    write(frame, f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` until the context exits. Lost partitions are recomputed."""
    # By default a cached plan keeps the configured partition count, regardless of data size.
    adaptive_partitioning = (
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    )
    with session_setting(frame.sparkSession, *adaptive_partitioning):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting.

    Contexts may overlap in any order, for example across threads. The last one to exit restores
    the original value.
    """
    override_key = spark._jsparkSession.sessionUUID(), key
    with _settings_lock:
        values = _setting_overrides.setdefault(
            override_key, [spark.conf.get(key, None)]
        )
        values.append(value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            del values[values.index(value, 1)]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _setting_overrides[override_key]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override several Spark SQL settings."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
