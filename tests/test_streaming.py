"""Streaming results are independent of micro-batch boundaries, replays and restarts."""

import math
import threading

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from hazecast.runtime import create_small_df
from hazecast.schema import LOCATION_SCHEMA, PAYLOAD_SCHEMA
from hazecast.sources.tables import split_by_id_range
from hazecast.streaming.base import StreamJob
from hazecast.streaming.deliveries import (
    AqiFeaturesJob,
    CurrentAqiJob,
    DeduplicationJob,
)
from hazecast.streaming.feeds import FeedJoinJob
from tests.builders import (
    make_response_body,
    column,
    make_deliveries,
    hour,
    make_payload,
    collect_records,
    corrupt_partitions,
)


@pytest.fixture
def unruly(spark):
    """Deliveries with a duplicate, a NaN that is later revised, and out-of-order and late hours."""
    return make_deliveries(
        spark,
        (1, "a", 0, 10),
        (2, "a", 2, 30),
        (2, "a", 2, 30),
        (3, "a", 1000, 70),
        (4, "a", 1001, math.nan),
        (5, "a", 1001, 99),
        (6, "a", 1, 20),
        (7, "a", 3, 40),
    )


@pytest.fixture
def locations(spark):
    return create_small_df(spark, [{"location": "a", "latitude": 1.0}], LOCATION_SCHEMA)


def process_batches(job: StreamJob, *batches) -> None:
    """Append each batch to the landing directory and run the job from its checkpoint."""
    for batch_df in batches:
        batch_df.coalesce(1).write.mode("append").parquet(f"{job.folder}/landing")
        job.run(f"{job.folder}/landing")


def fail_once(monkeypatch, target, method_name: str, after: bool = False) -> None:
    """Make the next call to a method raise, simulating a crash before or after it runs."""
    original = getattr(target, method_name)

    def failing_method(*args):
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(target, method_name, failing_method)


def test_crash_between_write_and_checkpoint_creates_no_duplicates(
    spark, unruly, tmp_path, monkeypatch
):
    landing_dir = f"{tmp_path}/landing"
    job = DeduplicationJob(spark, f"{tmp_path}/job")
    unruly.where("arrival_id <= 4").write.parquet(landing_dir)
    fail_once(monkeypatch, job, "process", after=True)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.start(landing_dir).awaitTermination()
    unruly.where("arrival_id > 4").write.mode("append").parquet(landing_dir)
    resumed_job = DeduplicationJob(spark, f"{tmp_path}/job")
    resumed_job.start(landing_dir).awaitTermination()
    assert column(resumed_job.result(), "arrival_id") == [1, 6, 2, 7, 3, 4]


@pytest.mark.parametrize("batches", [1, 3])
def test_features_use_only_data_available_at_arrival(spark, unruly, tmp_path, batches):
    job = AqiFeaturesJob(spark, str(tmp_path))
    process_batches(job, *split_by_id_range(unruly, "arrival_id", batches), unruly)
    rows = collect_records(job.result(), "datetime")
    assert [row["us_aqi_lag_1h"] for row in rows] == [None, 10, 10, 30, None, 70]
    assert [row["us_aqi_rolling_mean_6h"] for row in rows] == [10, 15, 20, 25, 70, 70]


def test_current_aqi_ignores_revisions_and_late_older_hours(spark, unruly, tmp_path):
    job = CurrentAqiJob(spark, str(tmp_path))
    process_batches(
        job,
        *map(unruly.where, ("arrival_id <= 4", "arrival_id > 4", "arrival_id <= 4")),
    )
    process_batches(job, unruly.limit(0))
    assert [list(row.values()) for row in collect_records(job.result())] == [
        ["a", hour(1000), 70, "Moderate"]
    ]
    (state,) = spark.read.format("statestore").load(f"{tmp_path}/checkpoint").collect()
    assert state.value.groupState.arrivals == [3, 4]


@pytest.mark.parametrize(("kind", "rows"), [(CurrentAqiJob, 30), (AqiFeaturesJob, 31)])
def test_batch_writes_only_updated_locations_even_on_replay(
    spark, tmp_path, monkeypatch, kind, rows
):
    job = kind(spark, str(tmp_path))
    process_batches(
        job, make_deliveries(spark, *((n, f"place {n}", 0, 10) for n in range(30)))
    )
    fail_once(monkeypatch, job, "process", after=True)
    with pytest.raises(StreamingQueryException, match="stopped"):
        process_batches(
            job,
            make_deliveries(
                spark, *((n, "place 7", 1, n) for n in range(3000, 39, -1))
            ),
        )
    resumed_job = kind(spark, str(tmp_path))
    resumed_job.run(f"{tmp_path}/landing")
    (metrics,) = resumed_job.monitor.costs
    assert (metrics.input_rows, metrics.updated_keys, metrics.state_keys) == (
        2961,
        1,
        30,
    )
    (written_row,) = collect_records(
        spark.read.parquet(str(next(tmp_path.glob("*/commit=2"))))
    )
    assert written_row["location"] == "place 7" and 40 in written_row.values()
    assert resumed_job.result().count() == rows


def test_feed_join_buffers_first_reading_until_matched(spark, tmp_path, monkeypatch):
    job = FeedJoinJob(spark, f"{tmp_path}/job")
    landing_dirs = [f"{tmp_path}/weather", f"{tmp_path}/air"]

    def write_payloads(*feeds: list[dict]) -> None:
        for payloads, landing_dir in zip(feeds, landing_dirs):
            create_small_df(spark, payloads, PAYLOAD_SCHEMA).write.mode(
                "append"
            ).parquet(landing_dir)

    write_payloads(
        [make_payload(1, make_response_body([0, 1], rain=[1, 1]))],
        [make_payload(1, make_response_body([0, 2], dust=[1, 1]))],
    )
    fail_once(monkeypatch, job, "process", after=True)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.start(*landing_dirs).awaitTermination()
    write_payloads(
        [make_payload(2, make_response_body(range(4), rain=[2] * 4))],
        [make_payload(2, make_response_body(range(3), dust=[2] * 3))],
    )
    job.start(*landing_dirs).awaitTermination()
    rows = collect_records(job.result(), "datetime")
    assert [(row["rain"], row["dust"]) for row in rows] == [(1, 1), (1, 2), (2, 1)]

    write_payloads([make_payload(3, make_response_body(range(4), rain=[3] * 4))], [])
    job.start(*landing_dirs).awaitTermination()
    assert [list(row.values()) for row in collect_records(job.waiting())] == [
        ["a", hour(3), "weather", 2]
    ]
    write_payloads([], [make_payload(3, make_response_body([3, 3], dust=[None, 4]))])
    job.start(*landing_dirs).awaitTermination()
    *earlier_rows, last_row = collect_records(job.result(), "datetime")
    assert earlier_rows == rows and (last_row["rain"], last_row["dust"]) == (2, None)
    state_df = spark.read.format("statestore").load(f"{job.folder}/checkpoint")
    weekly_states = state_df.select("value.groupState.*").collect()
    assert sum(len(state.paired) for state in weekly_states) == 4 and not any(
        state.readings for state in weekly_states
    )


@pytest.mark.parametrize("kind", [DeduplicationJob, AqiFeaturesJob])
def test_late_delivery_is_written_without_scanning_intermediate_partitions(
    spark, tmp_path, kind
):
    job = kind(spark, str(tmp_path))
    process_batches(
        job,
        make_deliveries(spark, (1, "a", 0, 10), (2, "a", 1000, 20), (3, "a", 3000, 30)),
    )
    corrupt_partitions(tmp_path, "month=2024-02-01")
    process_batches(
        job,
        make_deliveries(spark, (4, "a", 0, 99), (5, "a", 1, 40), (6, "a", 3001, 50)),
    )
    written_df = spark.read.parquet(str(next(tmp_path.glob("*/commit=2"))))
    assert column(written_df, "us_aqi") == [40, 50]


def test_backlog_is_processed_in_size_limited_batches(spark, unruly, tmp_path):
    job = DeduplicationJob(spark, f"{tmp_path}/job")
    landing_dir = f"{tmp_path}/landing"
    for predicate in ("arrival_id <= 4", "arrival_id > 4"):
        unruly.where(predicate).coalesce(1).write.mode("append").parquet(landing_dir)
    job.max_batch_bytes = 1
    job.start(landing_dir).awaitTermination()
    assert job.hours.commits.latest() == 2
    assert column(job.result(), "arrival_id") == [1, 6, 2, 7, 3, 4]
