"""Readings are shuffled once and task size stays bounded as input grows. All data is synthetic."""

import math
import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from hazecast import runtime
from hazecast.operators import dedup
from hazecast.plans import features, samples
from hazecast.runtime import session_setting, session_settings, write_in_small_tasks
from hazecast.schema import AQI_COLUMN, HOUR_KEY, MEASURE_COLUMNS
from tests.builders import make_deliveries, collect_records
from tests.test_plans import explain_plan

QUERIES = [
    features.feature_table_job,
    samples.band_scaler_stats,
    samples.prepare_training,
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    """Return a data directory with 30 hourly observations for each of 60 locations."""
    data_dir = tmp_path_factory.mktemp("tables")
    spark.range(1800).selectExpr(
        "id AS arrival_id",
        "string(id % 60) AS location",
        "timestamp_seconds(id div 60 * 3600) AS datetime",
        *(f"100 * rand({seed}) AS {name}" for seed, name in enumerate(MEASURE_COLUMNS)),
    ).write.parquet(f"{data_dir}/observations.parquet")
    return str(data_dir)


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the query ``plan`` and number of output ``files`` for every saved table."""
    original_save = DataFrameWriter.save
    recorded_writes = []

    def save_and_record(writer, path, **options):
        original_save(writer, path, **options)
        num_files = len(spark.read.parquet(path).inputFiles())
        recorded_writes.append(
            SimpleNamespace(plan=explain_plan(writer._df), files=num_files)
        )

    monkeypatch.setattr(DataFrameWriter, "save", save_and_record)
    return recorded_writes


@pytest.mark.parametrize("query", QUERIES)
def test_query_shuffles_once_and_sizes_partitions_from_input(
    spark, data, writes, monkeypatch, query
):
    monkeypatch.setattr(runtime, "_TASK_BYTES", 128 << 10)
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"
    ):
        with session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        ):
            query(spark, data)
    (write,) = writes
    assert len(re.findall(r"\) Exchange", write.plan)) == 1
    assert write.files > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_task_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "_TASK_BYTES", 64 << 10)
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    for num_rows in (10_000, 80_000):
        source, target = f"{tmp_path}/source{num_rows}", tmp_path / f"target{num_rows}"
        spark.range(num_rows).selectExpr("id", "rand(1) AS value").write.parquet(source)
        with session_settings(spark, low_parallelism_conf):
            original_conf = spark.conf.getAll
            write_in_small_tasks(
                spark.read.parquet(source).repartition("id"), str(target)
            )
            assert spark.conf.getAll == original_conf
        row_counts = [
            pq.read_metadata(file).num_rows for file in target.glob("*.parquet")
        ]
        assert sum(row_counts) == num_rows and max(row_counts) < 5000


@pytest.mark.parametrize(
    "columns", [(), [AQI_COLUMN], ["arrival_id", AQI_COLUMN], MEASURE_COLUMNS]
)
@pytest.mark.parametrize("crowded", ["hot", None])
def test_skewed_location_is_deduplicated_before_partitioning_by_location(
    spark, monkeypatch, columns, crowded
):
    monkeypatch.setattr(dedup, "_CROWDED_ROWS", 10)
    unskewed_rows = [
        (2, "a", 0, 20),
        (1, "a", 0, None),
        (3, "a", 1, math.nan),
        *[(4, "b", 1, 40)] * 2,
    ]
    deliveries_df = make_deliveries(
        spark, *unskewed_rows, *[(99 - n, crowded, n % 3, n) for n in range(30)]
    )
    assert (
        dedup._deduplicate_skewed_locations(deliveries_df, columns).count()
        == len(unskewed_rows) + 3
    )
    actual_df, expected_df = (
        dedup.deduplicate_deliveries(deliveries_df, columns, by_location)
        for by_location in (True, False)
    )
    assert collect_records(actual_df, *HOUR_KEY) == collect_records(
        expected_df, *HOUR_KEY
    )
