"""Builders for small synthetic test inputs."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hazecast.runtime import create_small_df
from hazecast.schema import DELIVERY_SCHEMA, double_columns_ddl

START = datetime(2024, 1, 1, tzinfo=UTC)


def hour(number: float) -> datetime:
    """Return the timestamp ``number`` hours after Monday, 1 January 2024, 00:00 UTC."""
    return START + timedelta(hours=number)


def make_series(
    spark: SparkSession, location: str = "a", at=None, **columns: list
) -> DataFrame:
    """Build one location's time series of double columns, hourly or at the hour offsets ``at``."""
    at = range(len(next(iter(columns.values())))) if at is None else at
    records = [
        {"location": location, "datetime": hour(offset)}
        | {name: values[i] for name, values in columns.items()}
        for i, offset in enumerate(at)
    ]
    schema = ", ".join(
        filter(
            None, ["location string, datetime timestamp", double_columns_ddl(columns)]
        )
    )
    return create_small_df(spark, records, schema)


def make_deliveries(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a deliveries DataFrame from ``(arrival_id, location, hour, us_aqi)`` tuples."""
    records = [
        {
            "arrival_id": arrival_id,
            "arrived_at": hour(offset),
            "location": location,
            "datetime": hour(offset),
            "us_aqi": aqi,
        }
        for arrival_id, location, offset, aqi in rows
    ]
    return create_small_df(spark, records, DELIVERY_SCHEMA)


def make_response_body(hours, utc_offset_seconds: int = 0, **arrays: list) -> str:
    """Build a feed's JSON response body for the given hours, with timestamps in local time."""
    utc_offset = timedelta(seconds=utc_offset_seconds)
    times = [f"{hour(offset) + utc_offset:%Y-%m-%dT%H:%M}" for offset in hours]
    hourly = {"time": times} | arrays
    return json.dumps({"utc_offset_seconds": utc_offset_seconds, "hourly": hourly})


def make_payload(
    payload_id: int, body: str | None, location: str = "a", status: int | None = 200
) -> dict:
    return {
        "payload_id": payload_id,
        "request_id": 1,
        "location": location,
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 1, 31),
        "fetched_at": hour(800),
        "http_status": status,
        "body": body,
    }


def make_poll(
    poll_id: int, at: float, hours, location: str = "a", aqi: float | None = 50.0
) -> dict:
    """Build a poll record whose weather and air-quality responses cover the same hours."""
    hours = list(hours)
    return {
        "poll_id": poll_id,
        "location": location,
        "polled_at": hour(at),
        "weather_body": make_response_body(
            hours, temperature_2m=[float(offset) for offset in hours]
        ),
        "air_body": make_response_body(hours, us_aqi=[aqi] * len(hours)),
    }


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dicts with timezone-aware timestamps, sorted by ``sort_cols``."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def column(df: DataFrame, name: str, sort_col: str = "datetime") -> list:
    return [record[name] for record in collect_records(df, sort_col)]


def corrupt_partitions(table_dir: Path, partition_glob: str) -> None:
    """Deliberately corrupt the files of the matching partitions, so that any read of them fails."""
    files = list(table_dir.glob(f"**/{partition_glob}/**/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"unreadable")
