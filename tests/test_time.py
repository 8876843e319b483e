"""Test UTC arithmetic, timestamp parsing, local time and backfill chunks in a non-UTC session."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hazecast.functions.clock import floor_to_hour, utc_date, utc_hour
from hazecast.functions.parsing import parse_timestamp_sql
from hazecast.functions.weather import calendar_features
from hazecast.operators.chunks import plan_chunks
from hazecast.operators.history import filter_date_range
from hazecast.operators.locations import with_local_time
from hazecast.runtime import create_small_df
from hazecast.schema import LOCATION_SCHEMA, REQUEST_SCHEMA
from tests.builders import column, hour, collect_records, make_series


def test_parses_only_complete_valid_iso_timestamps(spark):
    expected = {
        "2024-01-01T05:00": hour(4),
        "2024-01-01T05:00:36": hour(4.01),
        "2024-01-01T05:00Z": hour(5),
        "2024-01-01T05:00+05:30": hour(-0.5),
        "2024-01-01T05:00:00-03:00": hour(8),
        "2024-03-10T02:30": datetime(2024, 3, 10, 1, 30, tzinfo=UTC),
        "2024-02-30T00:00": None,
        "2024-01-01T24:00": None,
        "2024-01-01 05:00": None,
        "2024-01-01T05:00:00.5": None,
        "2024-01-01T05:00\n": None,
        "2024-01-01": None,
        "": None,
    }
    text_df = create_small_df(
        spark, [{"text": text} for text in expected], "text string"
    )
    parsed_rows = collect_records(
        text_df.withColumn("instant", F.expr(parse_timestamp_sql("text", "3600")))
    )
    assert {row["text"]: row["instant"] for row in parsed_rows} == expected


def test_utc_functions_handle_pre_epoch_timestamps(spark):
    timestamp = F.lit(datetime(1969, 12, 31, 23, 30, tzinfo=UTC))
    parts_df = spark.range(1).select(
        utc_date(timestamp), utc_hour(timestamp), floor_to_hour(timestamp)
    )
    assert list(collect_records(parts_df.toDF("day", "hour", "floor"))[0].values()) == [
        date(1969, 12, 31),
        23,
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]


def test_calendar_features_in_utc_and_local_timezone(spark):
    monday_morning_df = make_series(spark, at=[6])
    (utc_row,) = collect_records(
        monday_morning_df.withColumns(calendar_features(F.col("datetime")))
    )
    assert (utc_row["hour_sin"], utc_row["month_sin"]) == pytest.approx((1, 0.5))
    assert (utc_row["day_of_week_sin"], utc_row["is_weekend"]) == (0, 0)

    features = calendar_features(F.col("datetime"), F.lit("Etc/GMT+12"))
    (sunday_evening_row,) = collect_records(monday_morning_df.withColumns(features))
    assert (
        sunday_evening_row["hour_sin"],
        sunday_evening_row["is_weekend"],
    ) == pytest.approx((-1, 1))


def test_local_time_requires_exact_timezone_name(spark):
    timezones = {
        "a": "Asia/Kathmandu",
        "b": "asia/kathmandu",
        "c": "+05:00",
        "d": "PST",
        "e": None,
    }
    location_rows = [
        {"location": name, "timezone": timezone} for name, timezone in timezones.items()
    ]
    rows = [
        {"location": name, "datetime": hour(0)} for name in [*timezones, "unlisted"]
    ]
    localized_df = with_local_time(
        create_small_df(spark, rows, "location string, datetime timestamp"),
        create_small_df(spark, location_rows, LOCATION_SCHEMA),
    )
    local_times = [
        (row["local_datetime"], row["local_hour"])
        for row in collect_records(localized_df, "location")
    ]
    assert local_times == [
        (datetime(2024, 1, 1, 5, 45), datetime(2024, 1, 1, 5)),
        *[(None, None)] * 5,
    ]


def test_chunks_cover_every_requested_day_once(spark):
    date_ranges = [
        (date(2024, 1, 1), date(2024, 2, 1)),
        (date(2024, 1, 5), date(2024, 1, 5)),
        (date(2024, 1, 5), date(2024, 1, 4)),
        (None, date(2024, 3, 1)),
        (date(2024, 12, 29), None),
    ]
    requested_at = datetime(2024, 12, 31, 1, tzinfo=UTC)
    requests = [
        {
            "request_id": request_id,
            "requested_at": requested_at,
            "start_date": start,
            "end_date": end,
        }
        for request_id, (start, end) in enumerate(date_ranges)
    ]
    chunks_df = plan_chunks(create_small_df(spark, requests, REQUEST_SCHEMA))
    chunks = collect_records(chunks_df, "request_id", "chunk")
    assert [(c["request_id"], c["chunk_start"], c["chunk_end"]) for c in chunks] == [
        (0, date(2024, 1, 1), date(2024, 1, 31)),
        (0, date(2024, 2, 1), date(2024, 2, 1)),
        (1, date(2024, 1, 5), date(2024, 1, 5)),
        (3, date(2024, 2, 29), date(2024, 3, 1)),
        (4, date(2024, 12, 29), date(2024, 12, 30)),
    ]


def test_date_range_bounds_are_inclusive_and_optional(spark):
    hourly_df = make_series(spark, at=[-1, 0, 47, 48])
    filtered_df = filter_date_range(hourly_df, date(2024, 1, 1), date(2024, 1, 2))
    assert column(filtered_df, "datetime") == [hour(0), hour(47)]
    assert filter_date_range(hourly_df).count() == 4
