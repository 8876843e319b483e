"""Queries on the hourly history: time filters, pollutant views and latest values per location."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.aqi import SUBINDEX_LABELS, category
from hazecast.functions.clock import start_of_day
from hazecast.operators.windows import get_latest_rows
from hazecast.schema import AQI_COLUMN, HOUR_KEY

# Lookback window for live views and live forecasts.
LIVE_LOOKBACK = timedelta(days=5)

# Columns shown in the live views, in display order.
DISPLAY_POLLUTANTS = (
    "pm2_5",
    "pm10",
    "ozone",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "carbon_monoxide",
)
DISPLAY_WEATHER = (
    "temperature_2m",
    "relative_humidity_2m",
    "windspeed_10m",
    "cloud_cover",
    "dew_point_2m",
    "surface_pressure",
    "shortwave_radiation",
    "wind_gusts_10m",
)


def filter_recent(
    hours: DataFrame, now: datetime, lookback: timedelta = LIVE_LOOKBACK
) -> DataFrame:
    """Return rows at or after ``now - lookback``. There is no upper bound."""
    return hours.where(F.col("datetime") >= now - lookback)


def filter_date_range(
    hours: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return rows with a UTC date from ``start`` to ``end`` inclusive. None means unbounded."""
    if start is not None:
        hours = hours.where(F.col("datetime") >= start_of_day(start))
    if end is not None:
        hours = hours.where(F.col("datetime") < start_of_day(end) + timedelta(days=1))
    return hours


def unpivot_pollutants(
    hours: DataFrame, pollutants: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per location, hour and pollutant.

    ``pollutants`` defaults to the first three ``DISPLAY_POLLUTANTS`` present in the input.
    """
    if pollutants is None:
        pollutants = [name for name in DISPLAY_POLLUTANTS if name in hours.columns][:3]
    return hours.unpivot(list(HOUR_KEY), list(pollutants), "pollutant", "concentration")


def get_latest_readings(hours: DataFrame, limit: int = 120) -> DataFrame:
    """Return each location's latest ``limit`` AQI and pollutant rows, with a 1-based ``recency``."""
    return get_latest_rows(hours, limit).select(
        *HOUR_KEY, "recency", AQI_COLUMN, *DISPLAY_POLLUTANTS
    )


def get_latest_values(hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each location's latest row, even if they are null."""
    latest_row = F.max_by(F.struct("datetime", *columns), "datetime").alias("latest")
    return hours.groupBy("location").agg(latest_row).select("location", "latest.*")


def get_latest_aqi(hours: DataFrame) -> DataFrame:
    """Return each location's latest non-null AQI, with its timestamp and category."""
    latest_df = get_latest_values(
        hours.where(F.col(AQI_COLUMN).isNotNull()), [AQI_COLUMN]
    )
    return latest_df.select(
        *HOUR_KEY,
        F.col(AQI_COLUMN).alias("current_aqi"),
        category(F.col(AQI_COLUMN)).alias("category"),
    )


def get_current_conditions(hours: DataFrame) -> DataFrame:
    """Return each location's latest non-null AQI and its latest weather, which may be newer."""
    aqi_datetime = F.when(F.col(AQI_COLUMN).isNotNull(), F.col("datetime"))
    weather_struct = F.struct(
        F.col("datetime").alias("latest_datetime"), *DISPLAY_WEATHER
    )
    latest_df = hours.groupBy("location").agg(
        F.max_by(AQI_COLUMN, aqi_datetime).alias("current_aqi"),
        F.max(aqi_datetime).alias("aqi_datetime"),
        F.max_by(weather_struct, "datetime").alias("newest"),
    )
    aqi_category = category(F.col("current_aqi")).alias("category")
    return latest_df.where("current_aqi IS NOT NULL").select(
        "location", "current_aqi", "aqi_datetime", aqi_category, "newest.*"
    )


def get_subindex_breakdown(hours: DataFrame) -> DataFrame:
    """Unpivot the six provider sub-indices of each location's latest row, replacing null with 0."""
    stack_args = ", ".join(
        f"'{label}', coalesce({name}, 0D)" for name, label in SUBINDEX_LABELS.items()
    )
    unpivoted_df = get_latest_values(hours, list(SUBINDEX_LABELS)).selectExpr(
        *HOUR_KEY,
        f"stack({len(SUBINDEX_LABELS)}, {stack_args}) AS (pollutant, subindex)",
    )
    aqi_category = category(F.col("subindex")).alias("category")
    return unpivoted_df.select(
        "location", "pollutant", "datetime", "subindex", aqi_category
    )
